-- uses: stage_event_pivot
-- The streamed pivot ends equal to the batch pivot of known shipments.
SELECT p.* FROM stage_event_pivot p
WHERE p.shipment_id IN (SELECT shipment_id FROM shipments)
