-- uses: dedupe_orders
-- Recomputed promise and flag.
SELECT s.shipment_id, o.order_ts + to_days(c.sla_days) AS expected_promised_ts,
  s.promised_delivery_ts = o.order_ts + to_days(c.sla_days) AS promise_matches,
  CASE WHEN s.actual_delivery_ts <= s.promised_delivery_ts THEN 1 ELSE 0 END AS expected_flag,
  s.on_time_flag = CASE WHEN s.actual_delivery_ts <= s.promised_delivery_ts THEN 1 ELSE 0 END AS flag_matches
FROM shipments s LEFT JOIN dedupe_orders o ON o.order_id = s.order_id
LEFT JOIN carriers c ON c.carrier_id = s.carrier_id
