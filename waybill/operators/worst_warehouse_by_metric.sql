-- uses: mart_warehouse_performance
-- The worst warehouse on each metric.
SELECT metric, warehouse_id, warehouse_name, value FROM (
  SELECT *, row_number() OVER (PARTITION BY metric ORDER BY sort_key, warehouse_id) AS r FROM (
    SELECT 'avg_dwell_hours' AS metric, warehouse_id, warehouse_name, avg_dwell_hours AS value, -avg_dwell_hours AS sort_key FROM mart_warehouse_performance WHERE avg_dwell_hours IS NOT NULL
    UNION ALL
    SELECT 'on_time_pct', warehouse_id, warehouse_name, on_time_pct, on_time_pct FROM mart_warehouse_performance WHERE on_time_pct IS NOT NULL
    UNION ALL
    SELECT 'avg_total_fulfilment_days', warehouse_id, warehouse_name, avg_total_fulfilment_days, -avg_total_fulfilment_days FROM mart_warehouse_performance WHERE avg_total_fulfilment_days IS NOT NULL
  ) u) ranked
WHERE r = 1
