-- Shipments with contradicting 0/1 flags recomputed; all else unchanged.
SELECT shipment_id, order_id, carrier_id, lane_id, promised_delivery_ts, actual_delivery_ts,
  shipping_cost, late_penalty_cost,
  CASE WHEN on_time_flag = 1 AND actual_delivery_ts > promised_delivery_ts THEN 0
       WHEN on_time_flag = 0 AND actual_delivery_ts <= promised_delivery_ts THEN 1
       ELSE on_time_flag END AS on_time_flag
FROM shipments
