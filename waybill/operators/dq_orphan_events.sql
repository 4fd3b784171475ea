-- uses: dedupe_event_feed
-- T1, as outer join and IS NULL.
SELECT e.* FROM dedupe_event_feed e LEFT JOIN shipments s ON s.shipment_id = e.shipment_id
WHERE s.shipment_id IS NULL
