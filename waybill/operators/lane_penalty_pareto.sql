-- uses: mart_lane_performance
-- Penalty share of the worst fifth of lanes.
SELECT lane_group, lane_count, penalty_usd,
  (CASE WHEN ((sum(p) OVER ())::HUGEINT) IS NULL OR ((sum(p) OVER ())::HUGEINT) = 0 OR ((100 * p)::HUGEINT) IS NULL THEN NULL ELSE (CASE WHEN (((100 * p)::HUGEINT) < 0) <> (((sum(p) OVER ())::HUGEINT) < 0) THEN -1 ELSE 1 END) * ((2 * abs(((100 * p)::HUGEINT)) * 10 + abs(((sum(p) OVER ())::HUGEINT))) // (2 * abs(((sum(p) OVER ())::HUGEINT)))) / 10.0 END) AS pct_of_total
FROM (
  SELECT CASE WHEN tile = 1 THEN 'Top 20% of lanes (worst)' ELSE 'Other 80% of lanes' END AS lane_group,
    count(*)::BIGINT AS lane_count, sum(total_penalty_paid) AS penalty_usd,
    sum(((total_penalty_paid)::DECIMAL(38,2) * 100)::HUGEINT) AS p
  FROM (SELECT *, ntile(5) OVER (ORDER BY total_penalty_paid DESC, lane_id, origin_warehouse_id) AS tile
        FROM mart_lane_performance) t
  GROUP BY 1) g
