-- Shipment ids carrying the most events.
SELECT (row_number() OVER (ORDER BY events DESC, shipment_id))::INTEGER AS rank, shipment_id, events,
  events / (SELECT count(DISTINCT event_id) FROM stage_events)::DOUBLE AS share,
  shipment_id IN (SELECT shipment_id FROM shipments) AS known
FROM (SELECT shipment_id, count(DISTINCT event_id)::BIGINT AS events FROM stage_events GROUP BY 1) g
ORDER BY events DESC, shipment_id LIMIT 20
