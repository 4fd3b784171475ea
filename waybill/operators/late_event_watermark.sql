-- uses: dedupe_event_feed
-- Events behind the 48-hour watermark, by direct correlated maximum.
SELECT * FROM (
  SELECT e.event_id, e.shipment_id, e.stage, e.event_ts, e.received_ts,
    (SELECT max(p.event_ts) FROM dedupe_event_feed p WHERE p.received_ts < e.received_ts) - INTERVAL 48 HOUR AS watermark_ts
  FROM dedupe_event_feed e) w
WHERE event_ts < watermark_ts
