-- uses: dedupe_orders
-- Lowest matching lane per order.
SELECT o.order_id, replace(o.order_id, 'ORD', 'SHP') AS shipment_id,
  (SELECT min(l.lane_id) FROM lanes l WHERE l.origin_warehouse_id = o.warehouse_id AND l.dest_region = o.dest_region) AS lane_id,
  (SELECT l.baseline_transit_days FROM lanes l WHERE l.origin_warehouse_id = o.warehouse_id AND l.dest_region = o.dest_region ORDER BY l.lane_id LIMIT 1) AS baseline_transit_days
FROM dedupe_orders o
