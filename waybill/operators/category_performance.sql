-- uses: order_lifecycle
-- Per product category as stored.
SELECT product_category, count(*)::BIGINT AS shipments, sum(units)::BIGINT AS units,
  sum(order_value)::DECIMAL(38,2) AS revenue, sum(late_penalty_cost)::DECIMAL(38,2) AS penalty_paid,
  (CASE WHEN ((count(on_time_flag))::HUGEINT) IS NULL OR ((count(on_time_flag))::HUGEINT) = 0 OR ((100 * sum(on_time_flag))::HUGEINT) IS NULL THEN NULL ELSE (CASE WHEN (((100 * sum(on_time_flag))::HUGEINT) < 0) <> (((count(on_time_flag))::HUGEINT) < 0) THEN -1 ELSE 1 END) * ((2 * abs(((100 * sum(on_time_flag))::HUGEINT)) * 100 + abs(((count(on_time_flag))::HUGEINT))) // (2 * abs(((count(on_time_flag))::HUGEINT)))) / 100.0 END) AS otd_pct
FROM order_lifecycle GROUP BY 1
