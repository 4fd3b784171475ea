-- T2, written as the pairwise self-join.
SELECT shipment_id, min(CASE WHEN stage = 'DELIVERED' THEN event_ts END) AS first_delivered_ts,
  max(CASE WHEN stage = 'SHIPPED' THEN event_ts END) AS last_shipped_ts
FROM stage_events
WHERE shipment_id IN (
  SELECT DISTINCT d.shipment_id FROM stage_events d JOIN stage_events s
    ON s.shipment_id = d.shipment_id AND d.stage = 'DELIVERED' AND s.stage = 'SHIPPED'
   AND d.event_ts < s.event_ts)
GROUP BY shipment_id
