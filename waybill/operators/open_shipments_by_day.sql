-- uses: order_lifecycle
-- Journeys in transit at the end of each day, by direct count.
SELECT d.day::DATE AS day,
  (SELECT count(*) FROM order_lifecycle l WHERE l.shipped_ts < d.day + INTERVAL 1 DAY AND l.delivered_ts >= d.day + INTERVAL 1 DAY)::BIGINT AS in_transit,
  (SELECT count(*) FROM order_lifecycle l WHERE l.shipped_ts::DATE = d.day::DATE)::BIGINT AS shipped_on_day,
  (SELECT count(*) FROM order_lifecycle l WHERE l.delivered_ts::DATE = d.day::DATE)::BIGINT AS delivered_on_day
FROM (SELECT unnest(generate_series((SELECT min(shipped_ts)::DATE FROM order_lifecycle)::TIMESTAMP,
                                    (SELECT max(delivered_ts)::DATE FROM order_lifecycle)::TIMESTAMP,
                                    INTERVAL 1 DAY)) AS day) d
