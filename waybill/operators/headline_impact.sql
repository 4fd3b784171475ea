-- uses: order_lifecycle
-- Network headline and annualised penalty run rate.
SELECT count(*)::BIGINT AS total_shipments,
  (CASE WHEN ((count(on_time_flag))::HUGEINT) IS NULL OR ((count(on_time_flag))::HUGEINT) = 0 OR ((100 * sum(on_time_flag))::HUGEINT) IS NULL THEN NULL ELSE (CASE WHEN (((100 * sum(on_time_flag))::HUGEINT) < 0) <> (((count(on_time_flag))::HUGEINT) < 0) THEN -1 ELSE 1 END) * ((2 * abs(((100 * sum(on_time_flag))::HUGEINT)) * 10 + abs(((count(on_time_flag))::HUGEINT))) // (2 * abs(((count(on_time_flag))::HUGEINT)))) / 10.0 END) AS overall_otd_pct,
  (CASE WHEN ((1 * 100)::HUGEINT) IS NULL OR ((1 * 100)::HUGEINT) = 0 OR ((sum(((shipping_cost) * 100)::HUGEINT))::HUGEINT) IS NULL THEN NULL ELSE (CASE WHEN (((sum(((shipping_cost) * 100)::HUGEINT))::HUGEINT) < 0) <> (((1 * 100)::HUGEINT) < 0) THEN -1 ELSE 1 END) * ((2 * abs(((sum(((shipping_cost) * 100)::HUGEINT))::HUGEINT)) * 1 + abs(((1 * 100)::HUGEINT))) // (2 * abs(((1 * 100)::HUGEINT)))) / 1.0 END) AS total_shipping_spend,
  (CASE WHEN ((1 * 100)::HUGEINT) IS NULL OR ((1 * 100)::HUGEINT) = 0 OR ((sum(((late_penalty_cost) * 100)::HUGEINT))::HUGEINT) IS NULL THEN NULL ELSE (CASE WHEN (((sum(((late_penalty_cost) * 100)::HUGEINT))::HUGEINT) < 0) <> (((1 * 100)::HUGEINT) < 0) THEN -1 ELSE 1 END) * ((2 * abs(((sum(((late_penalty_cost) * 100)::HUGEINT))::HUGEINT)) * 1 + abs(((1 * 100)::HUGEINT))) // (2 * abs(((1 * 100)::HUGEINT)))) / 1.0 END) AS total_late_penalties,
  (CASE WHEN ((sum(((shipping_cost) * 100)::HUGEINT))::HUGEINT) IS NULL OR ((sum(((shipping_cost) * 100)::HUGEINT))::HUGEINT) = 0 OR ((100 * sum(((late_penalty_cost) * 100)::HUGEINT))::HUGEINT) IS NULL THEN NULL ELSE (CASE WHEN (((100 * sum(((late_penalty_cost) * 100)::HUGEINT))::HUGEINT) < 0) <> (((sum(((shipping_cost) * 100)::HUGEINT))::HUGEINT) < 0) THEN -1 ELSE 1 END) * ((2 * abs(((100 * sum(((late_penalty_cost) * 100)::HUGEINT))::HUGEINT)) * 10 + abs(((sum(((shipping_cost) * 100)::HUGEINT))::HUGEINT))) // (2 * abs(((sum(((shipping_cost) * 100)::HUGEINT))::HUGEINT)))) / 10.0 END) AS penalty_pct_of_spend,
  (CASE WHEN (((epoch(max(order_ts)) - epoch(min(order_ts)))::HUGEINT * 100)::HUGEINT) IS NULL OR (((epoch(max(order_ts)) - epoch(min(order_ts)))::HUGEINT * 100)::HUGEINT) = 0 OR ((sum(((late_penalty_cost) * 100)::HUGEINT) * 12 * 2629800)::HUGEINT) IS NULL THEN NULL ELSE (CASE WHEN (((sum(((late_penalty_cost) * 100)::HUGEINT) * 12 * 2629800)::HUGEINT) < 0) <> ((((epoch(max(order_ts)) - epoch(min(order_ts)))::HUGEINT * 100)::HUGEINT) < 0) THEN -1 ELSE 1 END) * ((2 * abs(((sum(((late_penalty_cost) * 100)::HUGEINT) * 12 * 2629800)::HUGEINT)) * 1 + abs((((epoch(max(order_ts)) - epoch(min(order_ts)))::HUGEINT * 100)::HUGEINT))) // (2 * abs((((epoch(max(order_ts)) - epoch(min(order_ts)))::HUGEINT * 100)::HUGEINT)))) / 1.0 END) AS annualized_penalty_run_rate
FROM order_lifecycle
