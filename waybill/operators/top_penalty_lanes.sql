-- uses: mart_lane_performance
-- The five lanes with most penalties and their share of all lanes.
SELECT * FROM (
  SELECT (row_number() OVER (ORDER BY total_penalty_paid DESC, lane_id, origin_warehouse_id))::INTEGER AS rank,
    lane_id, origin_warehouse_id, origin_warehouse, dest_region, shipments, avg_transit_days,
    transit_drag_days AS days_over_baseline, on_time_pct, total_penalty_paid AS penalty_usd,
    (CASE WHEN ((sum(((total_penalty_paid)::DECIMAL(38,2) * 100)::HUGEINT) OVER ())::HUGEINT) IS NULL OR ((sum(((total_penalty_paid)::DECIMAL(38,2) * 100)::HUGEINT) OVER ())::HUGEINT) = 0 OR ((100 * ((total_penalty_paid)::DECIMAL(38,2) * 100)::HUGEINT)::HUGEINT) IS NULL THEN NULL ELSE (CASE WHEN (((100 * ((total_penalty_paid)::DECIMAL(38,2) * 100)::HUGEINT)::HUGEINT) < 0) <> (((sum(((total_penalty_paid)::DECIMAL(38,2) * 100)::HUGEINT) OVER ())::HUGEINT) < 0) THEN -1 ELSE 1 END) * ((2 * abs(((100 * ((total_penalty_paid)::DECIMAL(38,2) * 100)::HUGEINT)::HUGEINT)) * 100 + abs(((sum(((total_penalty_paid)::DECIMAL(38,2) * 100)::HUGEINT) OVER ())::HUGEINT))) // (2 * abs(((sum(((total_penalty_paid)::DECIMAL(38,2) * 100)::HUGEINT) OVER ())::HUGEINT)))) / 100.0 END) AS pct_of_total_penalty
  FROM mart_lane_performance) r
WHERE rank <= 5
