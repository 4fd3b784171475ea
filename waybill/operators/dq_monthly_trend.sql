-- uses: dedupe_orders, dq_stage_order
-- Monthly failures of the shipment-level tests.
SELECT strftime(o.order_ts, '%Y-%m') AS year_month, count(*)::BIGINT AS shipments,
  count(*) FILTER (WHERE t2.shipment_id IS NOT NULL)::BIGINT AS t2_stage_order,
  count(*) FILTER (WHERE s.actual_delivery_ts < o.order_ts)::BIGINT AS t3_negative_transit,
  count(*) FILTER (WHERE s.carrier_id IS NULL)::BIGINT AS t4_missing_carrier,
  count(*) FILTER (WHERE (s.on_time_flag = 1 AND s.actual_delivery_ts > s.promised_delivery_ts)
                      OR (s.on_time_flag = 0 AND s.actual_delivery_ts <= s.promised_delivery_ts))::BIGINT AS t6_flag_mismatch,
  count(*) FILTER (WHERE s.on_time_flag = 0 AND s.late_penalty_cost = 0)::BIGINT AS t7_late_without_penalty
FROM shipments s JOIN dedupe_orders o ON o.order_id = s.order_id
LEFT JOIN dq_stage_order t2 ON t2.shipment_id = s.shipment_id
GROUP BY 1
