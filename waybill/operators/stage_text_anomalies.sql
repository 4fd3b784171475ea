-- Stage text that is not an exact stage name.
SELECT stage, count(DISTINCT event_id)::BIGINT AS events, count(DISTINCT shipment_id)::BIGINT AS shipments,
  CASE WHEN upper(regexp_replace(regexp_replace(stage, '^\s+|\s+$', '', 'g'), '\s+', '_', 'g'))
            IN ('ORDERED', 'PICKED', 'PACKED', 'SHIPPED', 'IN_TRANSIT', 'DELIVERED')
       THEN upper(regexp_replace(regexp_replace(stage, '^\s+|\s+$', '', 'g'), '\s+', '_', 'g')) END AS canonical_stage
FROM stage_events
WHERE stage NOT IN ('ORDERED', 'PICKED', 'PACKED', 'SHIPPED', 'IN_TRANSIT', 'DELIVERED')
GROUP BY stage
