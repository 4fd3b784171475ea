-- uses: dedupe_event_feed
-- Current status per shipment after the whole feed.
SELECT g.shipment_id, c.stage AS last_stage, c.event_ts AS last_event_ts, c.event_id AS last_event_id, g.events_seen
FROM (SELECT shipment_id, count(*)::BIGINT AS events_seen FROM dedupe_event_feed GROUP BY 1) g
LEFT JOIN (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY shipment_id ORDER BY event_ts DESC,
      CASE stage WHEN 'DELIVERED' THEN 6 WHEN 'IN_TRANSIT' THEN 5 WHEN 'SHIPPED' THEN 4
                 WHEN 'PACKED' THEN 3 WHEN 'PICKED' THEN 2 WHEN 'ORDERED' THEN 1 ELSE 0 END DESC,
      event_id DESC) AS r
    FROM dedupe_event_feed WHERE event_ts IS NOT NULL) x WHERE r = 1) c
ON c.shipment_id = g.shipment_id
