-- uses: mart_warehouse_performance
-- Warehouses with most penalties, with running totals.
SELECT * FROM (
  SELECT (row_number() OVER w)::INTEGER AS rank, warehouse_id, warehouse_name,
    total_penalty_paid AS penalty_usd,
    sum(total_penalty_paid) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_penalty_usd,
    (CASE WHEN ((sum(((total_penalty_paid)::DECIMAL(38,2) * 100)::HUGEINT) OVER ())::HUGEINT) IS NULL OR ((sum(((total_penalty_paid)::DECIMAL(38,2) * 100)::HUGEINT) OVER ())::HUGEINT) = 0 OR ((100 * sum(((total_penalty_paid)::DECIMAL(38,2) * 100)::HUGEINT) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))::HUGEINT) IS NULL THEN NULL ELSE (CASE WHEN (((100 * sum(((total_penalty_paid)::DECIMAL(38,2) * 100)::HUGEINT) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))::HUGEINT) < 0) <> (((sum(((total_penalty_paid)::DECIMAL(38,2) * 100)::HUGEINT) OVER ())::HUGEINT) < 0) THEN -1 ELSE 1 END) * ((2 * abs(((100 * sum(((total_penalty_paid)::DECIMAL(38,2) * 100)::HUGEINT) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))::HUGEINT)) * 10 + abs(((sum(((total_penalty_paid)::DECIMAL(38,2) * 100)::HUGEINT) OVER ())::HUGEINT))) // (2 * abs(((sum(((total_penalty_paid)::DECIMAL(38,2) * 100)::HUGEINT) OVER ())::HUGEINT)))) / 10.0 END) AS running_pct_of_total
  FROM mart_warehouse_performance
  WINDOW w AS (ORDER BY total_penalty_paid DESC, warehouse_id)) r
WHERE rank <= 2
