-- uses: mart_carrier_performance
-- Per carrier service and cost side by side.
SELECT carrier_id, carrier_name, shipments, on_time_pct, avg_breach_days, avg_shipping_cost,
  total_penalty_paid
FROM mart_carrier_performance
