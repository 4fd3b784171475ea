-- uses: dedupe_orders
-- T3.
SELECT s.shipment_id, s.order_id, o.order_ts, s.actual_delivery_ts
FROM shipments s JOIN dedupe_orders o ON o.order_id = s.order_id
WHERE s.actual_delivery_ts < o.order_ts
