-- uses: order_lifecycle
-- On-time rate per carrier before and after flag repair.
SELECT l.carrier_id, count(*)::BIGINT AS shipments,
  count(*) FILTER (WHERE s.on_time_flag IS DISTINCT FROM l.on_time_flag)::BIGINT AS repaired_flags,
  (CASE WHEN ((count(s.on_time_flag))::HUGEINT) IS NULL OR ((count(s.on_time_flag))::HUGEINT) = 0 OR ((100 * sum(s.on_time_flag))::HUGEINT) IS NULL THEN NULL ELSE (CASE WHEN (((100 * sum(s.on_time_flag))::HUGEINT) < 0) <> (((count(s.on_time_flag))::HUGEINT) < 0) THEN -1 ELSE 1 END) * ((2 * abs(((100 * sum(s.on_time_flag))::HUGEINT)) * 100 + abs(((count(s.on_time_flag))::HUGEINT))) // (2 * abs(((count(s.on_time_flag))::HUGEINT)))) / 100.0 END) AS otd_before,
  (CASE WHEN ((count(l.on_time_flag))::HUGEINT) IS NULL OR ((count(l.on_time_flag))::HUGEINT) = 0 OR ((100 * sum(l.on_time_flag))::HUGEINT) IS NULL THEN NULL ELSE (CASE WHEN (((100 * sum(l.on_time_flag))::HUGEINT) < 0) <> (((count(l.on_time_flag))::HUGEINT) < 0) THEN -1 ELSE 1 END) * ((2 * abs(((100 * sum(l.on_time_flag))::HUGEINT)) * 100 + abs(((count(l.on_time_flag))::HUGEINT))) // (2 * abs(((count(l.on_time_flag))::HUGEINT)))) / 100.0 END) AS otd_after
FROM order_lifecycle l JOIN shipments s ON s.shipment_id = l.shipment_id
GROUP BY l.carrier_id
