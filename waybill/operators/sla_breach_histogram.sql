-- uses: order_lifecycle
-- Whole days early or late per carrier.
SELECT carrier_id, floor((epoch_us(actual_delivery_ts) - epoch_us(promised_delivery_ts)) / 86400000000.0)::BIGINT AS breach_day,
  count(*)::BIGINT AS shipments, count(*) FILTER (WHERE on_time_flag = 1)::BIGINT AS on_time
FROM order_lifecycle WHERE carrier_id IS NOT NULL GROUP BY 1, 2
