-- uses: mart_warehouse_performance
-- Warehouses ranked by mean dwell.
SELECT (row_number() OVER (ORDER BY avg_dwell_hours DESC NULLS FIRST, warehouse_id ASC))::INTEGER AS rank,
  warehouse_id, warehouse_name, region, shipments, avg_dwell_hours, avg_transit_days,
  avg_total_fulfilment_days, on_time_pct, total_penalty_paid
FROM mart_warehouse_performance
