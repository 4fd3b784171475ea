-- T7.
SELECT shipment_id, carrier_id, floor((epoch_us(actual_delivery_ts) - epoch_us(promised_delivery_ts)) / 1000000.0)::BIGINT AS late_seconds
FROM shipments WHERE on_time_flag = 0 AND late_penalty_cost = 0
