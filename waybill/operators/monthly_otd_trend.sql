-- uses: mart_kpi_daily
-- Monthly roll-up of the daily mart.
SELECT strftime(order_date, '%Y-%m') AS year_month, sum(shipments)::BIGINT AS shipments,
  (CASE WHEN ((sum(shipments))::HUGEINT) IS NULL OR ((sum(shipments))::HUGEINT) = 0 OR ((100 * sum(on_time_shipments))::HUGEINT) IS NULL THEN NULL ELSE (CASE WHEN (((100 * sum(on_time_shipments))::HUGEINT) < 0) <> (((sum(shipments))::HUGEINT) < 0) THEN -1 ELSE 1 END) * ((2 * abs(((100 * sum(on_time_shipments))::HUGEINT)) * 100 + abs(((sum(shipments))::HUGEINT))) // (2 * abs(((sum(shipments))::HUGEINT)))) / 100.0 END) AS otd_pct,
  (CASE WHEN ((100)::HUGEINT) IS NULL OR ((100)::HUGEINT) = 0 OR ((sum(((daily_penalty_cost)::DECIMAL(38,2) * 100)::HUGEINT))::HUGEINT) IS NULL THEN NULL ELSE (CASE WHEN (((sum(((daily_penalty_cost)::DECIMAL(38,2) * 100)::HUGEINT))::HUGEINT) < 0) <> (((100)::HUGEINT) < 0) THEN -1 ELSE 1 END) * ((2 * abs(((sum(((daily_penalty_cost)::DECIMAL(38,2) * 100)::HUGEINT))::HUGEINT)) * 1 + abs(((100)::HUGEINT))) // (2 * abs(((100)::HUGEINT)))) / 1.0 END) AS monthly_penalty
FROM mart_kpi_daily GROUP BY 1
