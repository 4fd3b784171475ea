-- Surcharge implied by the rating rule.
SELECT s.shipment_id,
  (s.shipping_cost - c.base_cost - 0.8 * l.baseline_transit_days)::DECIMAL(12,3) AS implied_surcharge,
  (s.shipping_cost - c.base_cost - 0.8 * l.baseline_transit_days) BETWEEN -0.005 AND 6.005 AS within_range
FROM shipments s LEFT JOIN carriers c ON c.carrier_id = s.carrier_id
LEFT JOIN lanes l ON l.lane_id = s.lane_id
