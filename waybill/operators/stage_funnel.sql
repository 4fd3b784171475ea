-- uses: dedupe_orders
-- Shipments reaching each stage per order warehouse.
SELECT o.warehouse_id, count(*)::BIGINT AS shipments,
  count(*) FILTER (WHERE s.shipment_id IN (SELECT shipment_id FROM stage_events WHERE stage = 'ORDERED'))::BIGINT AS with_ordered,
  count(*) FILTER (WHERE s.shipment_id IN (SELECT shipment_id FROM stage_events WHERE stage = 'PICKED'))::BIGINT AS with_picked,
  count(*) FILTER (WHERE s.shipment_id IN (SELECT shipment_id FROM stage_events WHERE stage = 'PACKED'))::BIGINT AS with_packed,
  count(*) FILTER (WHERE s.shipment_id IN (SELECT shipment_id FROM stage_events WHERE stage = 'SHIPPED'))::BIGINT AS with_shipped,
  count(*) FILTER (WHERE s.shipment_id IN (SELECT shipment_id FROM stage_events WHERE stage = 'IN_TRANSIT'))::BIGINT AS with_in_transit,
  count(*) FILTER (WHERE s.shipment_id IN (SELECT shipment_id FROM stage_events WHERE stage = 'DELIVERED'))::BIGINT AS with_delivered
FROM shipments s LEFT JOIN dedupe_orders o ON o.order_id = s.order_id
GROUP BY 1
