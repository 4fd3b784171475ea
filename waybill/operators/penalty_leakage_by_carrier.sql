-- uses: penalty_recompute
-- Stored penalties against the penalty rule, per carrier.
SELECT s.carrier_id, count(*)::BIGINT AS shipments,
  count(*) FILTER (WHERE NOT p.penalty_matches)::BIGINT AS mismatched,
  coalesce(sum(CASE WHEN p.expected_penalty > p.late_penalty_cost THEN p.expected_penalty - p.late_penalty_cost END), 0)::DECIMAL(38,2) AS undercharged,
  coalesce(sum(CASE WHEN p.expected_penalty < p.late_penalty_cost THEN p.late_penalty_cost - p.expected_penalty END), 0)::DECIMAL(38,2) AS overcharged
FROM penalty_recompute p JOIN shipments s ON s.shipment_id = p.shipment_id
GROUP BY s.carrier_id
