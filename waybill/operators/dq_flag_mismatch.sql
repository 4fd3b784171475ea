-- T6.
SELECT shipment_id, on_time_flag, floor((epoch_us(actual_delivery_ts) - epoch_us(promised_delivery_ts)) / 1000000.0)::BIGINT AS late_seconds
FROM shipments
WHERE (on_time_flag = 1 AND actual_delivery_ts > promised_delivery_ts)
   OR (on_time_flag = 0 AND actual_delivery_ts <= promised_delivery_ts)
