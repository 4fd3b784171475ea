-- Stages scanned under more than one event id.
SELECT shipment_id, stage, count(DISTINCT event_id)::BIGINT AS scans, min(event_ts) AS first_ts, max(event_ts) AS last_ts
FROM stage_events GROUP BY shipment_id, stage HAVING count(DISTINCT event_id) > 1
