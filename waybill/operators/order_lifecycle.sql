-- uses: dedupe_orders, stage_event_pivot, flag_repair_run
-- One row per valid shipment journey.
SELECT s.shipment_id, s.order_id, o.order_ts, o.product_category, o.order_value, o.units,
  o.warehouse_id, w.warehouse_name, w.region AS origin_region,
  s.carrier_id, c.carrier_name, c.service_level, c.sla_days,
  s.lane_id, l.dest_region, l.baseline_transit_days,
  p.ordered_ts,
  p.picked_ts,
  p.packed_ts,
  p.shipped_ts,
  p.in_transit_ts,
  p.delivered_ts,
  s.promised_delivery_ts, s.actual_delivery_ts, s.on_time_flag, s.shipping_cost, s.late_penalty_cost,
  (epoch_us(p.shipped_ts) - epoch_us(p.ordered_ts)) / 3600000000.0 AS warehouse_dwell_hours,
  (epoch_us(p.delivered_ts) - epoch_us(p.shipped_ts)) / 86400000000.0 AS transit_days,
  (epoch_us(p.delivered_ts) - epoch_us(p.ordered_ts)) / 86400000000.0 AS total_fulfilment_days,
  (epoch_us(s.actual_delivery_ts) - epoch_us(s.promised_delivery_ts)) / 86400000000.0 AS sla_breach_days,
  s.shipping_cost + s.late_penalty_cost AS total_shipment_cost
FROM flag_repair_run s
JOIN stage_event_pivot p ON p.shipment_id = s.shipment_id
JOIN dedupe_orders o ON o.order_id = s.order_id
JOIN warehouses w ON w.warehouse_id = o.warehouse_id
JOIN lanes l ON l.lane_id = s.lane_id
LEFT JOIN carriers c ON c.carrier_id = s.carrier_id
WHERE p.event_count = 6 AND p.delivered_ts > p.shipped_ts AND s.actual_delivery_ts > o.order_ts
