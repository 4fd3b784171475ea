-- uses: order_lifecycle
-- Seven-day trailing on-time rate per warehouse.
SELECT warehouse_id, order_date, shipments_7d, on_time_7d, (CASE WHEN ((shipments_7d)::HUGEINT) IS NULL OR ((shipments_7d)::HUGEINT) = 0 OR ((100 * on_time_7d)::HUGEINT) IS NULL THEN NULL ELSE (CASE WHEN (((100 * on_time_7d)::HUGEINT) < 0) <> (((shipments_7d)::HUGEINT) < 0) THEN -1 ELSE 1 END) * ((2 * abs(((100 * on_time_7d)::HUGEINT)) * 100 + abs(((shipments_7d)::HUGEINT))) // (2 * abs(((shipments_7d)::HUGEINT)))) / 100.0 END) AS otd_7d
FROM (
  SELECT warehouse_id, order_date,
    sum(n) OVER w::BIGINT AS shipments_7d, sum(ok) OVER w::BIGINT AS on_time_7d
  FROM (SELECT warehouse_id, order_ts::DATE AS order_date, count(*) AS n, sum(on_time_flag) AS ok
        FROM order_lifecycle GROUP BY 1, 2) d
  WINDOW w AS (PARTITION BY warehouse_id ORDER BY order_date RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)) r
