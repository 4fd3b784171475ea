-- uses: mart_carrier_performance
-- Carriers ranked by on-time rate.
SELECT (row_number() OVER (ORDER BY on_time_pct DESC NULLS FIRST, carrier_id ASC))::INTEGER AS rank,
  carrier_id, carrier_name, service_level, shipments, on_time_pct AS otd_pct,
  avg_breach_days AS avg_days_late, total_penalty_paid AS penalty_usd,
  penalty_pct_of_spend AS penalty_pct
FROM mart_carrier_performance
