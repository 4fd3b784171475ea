-- uses: order_lifecycle
-- Milestones back to stage events.
SELECT shipment_id || '-1' AS event_id, shipment_id, 'ORDERED' AS stage, ordered_ts AS event_ts FROM order_lifecycle WHERE ordered_ts IS NOT NULL
UNION ALL
SELECT shipment_id || '-2' AS event_id, shipment_id, 'PICKED' AS stage, picked_ts AS event_ts FROM order_lifecycle WHERE picked_ts IS NOT NULL
UNION ALL
SELECT shipment_id || '-3' AS event_id, shipment_id, 'PACKED' AS stage, packed_ts AS event_ts FROM order_lifecycle WHERE packed_ts IS NOT NULL
UNION ALL
SELECT shipment_id || '-4' AS event_id, shipment_id, 'SHIPPED' AS stage, shipped_ts AS event_ts FROM order_lifecycle WHERE shipped_ts IS NOT NULL
UNION ALL
SELECT shipment_id || '-5' AS event_id, shipment_id, 'IN_TRANSIT' AS stage, in_transit_ts AS event_ts FROM order_lifecycle WHERE in_transit_ts IS NOT NULL
UNION ALL
SELECT shipment_id || '-6' AS event_id, shipment_id, 'DELIVERED' AS stage, delivered_ts AS event_ts FROM order_lifecycle WHERE delivered_ts IS NOT NULL
