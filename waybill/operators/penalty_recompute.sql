-- Recomputed late penalty.
SELECT shipment_id,
  CASE WHEN late <= 0 THEN 0.00::DECIMAL(8,2)
       ELSE ((500 + ((2 * 350 * least(late, 864000)::HUGEINT + 86400) // (2 * 86400))) / 100.0)::DECIMAL(8,2) END AS expected_penalty,
  late_penalty_cost,
  CASE WHEN late <= 0 THEN 0.00::DECIMAL(8,2)
       ELSE ((500 + ((2 * 350 * least(late, 864000)::HUGEINT + 86400) // (2 * 86400))) / 100.0)::DECIMAL(8,2) END = late_penalty_cost AS penalty_matches
FROM (SELECT *, floor((epoch_us(actual_delivery_ts) - epoch_us(promised_delivery_ts)) / 1000000.0)::BIGINT AS late FROM shipments) s
