-- uses: mart_lane_performance
-- The five lanes with the lowest on-time rate.
SELECT * FROM (
  SELECT (row_number() OVER (ORDER BY on_time_pct ASC NULLS LAST, lane_id, origin_warehouse_id))::INTEGER AS rank,
    lane_id, origin_warehouse_id, origin_warehouse, dest_region, shipments, on_time_pct
  FROM mart_lane_performance) r
WHERE rank <= 5
