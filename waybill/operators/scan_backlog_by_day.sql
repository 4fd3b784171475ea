-- uses: dedupe_event_feed
-- Scanner messages received over an hour after the scan, per scan date and stage.
SELECT event_ts::DATE AS scan_date, stage, count(*)::BIGINT AS events,
  count(*) FILTER (WHERE epoch(received_ts) - epoch(event_ts) > 3600)::BIGINT AS late_scans,
  max(epoch(received_ts) - epoch(event_ts)) / 3600.0 AS max_delay_hours,
  (count(*) FILTER (WHERE epoch(received_ts) - epoch(event_ts) > 3600))::DOUBLE / count(*) AS late_share
FROM dedupe_event_feed
WHERE event_ts IS NOT NULL
GROUP BY 1, 2
