-- T4.
SELECT shipment_id, order_id, lane_id FROM shipments WHERE carrier_id IS NULL
