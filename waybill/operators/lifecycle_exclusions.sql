-- uses: dedupe_orders, stage_event_pivot
-- Every shipment: kept or its first exclusion reason.
SELECT reason, count(*)::BIGINT AS shipments, sum(late_penalty_cost)::DECIMAL(38,2) AS late_penalty_cost
FROM (
  SELECT s.late_penalty_cost,
    CASE WHEN o.order_id IS NULL THEN 'missing_order'
         WHEN l.lane_id IS NULL THEN 'missing_lane'
         WHEN NOT EXISTS (SELECT 1 FROM warehouses w WHERE w.warehouse_id = o.warehouse_id) THEN 'missing_warehouse'
         WHEN p.shipment_id IS NULL THEN 'no_events'
         WHEN p.event_count <> 6 THEN 'event_count_not_6'
         WHEN NOT coalesce(p.delivered_ts > p.shipped_ts, false) THEN 'delivered_not_after_shipped'
         WHEN NOT coalesce(s.actual_delivery_ts > o.order_ts, false) THEN 'delivery_not_after_order'
         ELSE 'kept' END AS reason
  FROM shipments s
  LEFT JOIN dedupe_orders o ON o.order_id = s.order_id
  LEFT JOIN (SELECT DISTINCT lane_id FROM lanes) l ON l.lane_id = s.lane_id
  LEFT JOIN stage_event_pivot p ON p.shipment_id = s.shipment_id) r
GROUP BY reason
