-- One row per scanner message id.
SELECT event_id, shipment_id, stage, event_ts, received_ts
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY event_id
    ORDER BY received_ts NULLS FIRST, shipment_id NULLS FIRST, stage NULLS FIRST,
             event_ts NULLS FIRST) AS rn
  FROM stage_events) d
WHERE rn = 1
