-- Latest time per exact stage name and distinct event count, every shipment id.
SELECT shipment_id,
  max(CASE WHEN stage = 'ORDERED' THEN event_ts END) AS ordered_ts,
  max(CASE WHEN stage = 'PICKED' THEN event_ts END) AS picked_ts,
  max(CASE WHEN stage = 'PACKED' THEN event_ts END) AS packed_ts,
  max(CASE WHEN stage = 'SHIPPED' THEN event_ts END) AS shipped_ts,
  max(CASE WHEN stage = 'IN_TRANSIT' THEN event_ts END) AS in_transit_ts,
  max(CASE WHEN stage = 'DELIVERED' THEN event_ts END) AS delivered_ts,
  count(DISTINCT event_id) AS event_count
FROM stage_events
GROUP BY shipment_id
