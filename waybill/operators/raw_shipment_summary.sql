-- Raw shipments before cleaning.
SELECT (CASE WHEN ((count(on_time_flag) FILTER (WHERE carrier_id IS NOT NULL))::HUGEINT) IS NULL OR ((count(on_time_flag) FILTER (WHERE carrier_id IS NOT NULL))::HUGEINT) = 0 OR ((100 * sum(on_time_flag) FILTER (WHERE carrier_id IS NOT NULL))::HUGEINT) IS NULL THEN NULL ELSE (CASE WHEN (((100 * sum(on_time_flag) FILTER (WHERE carrier_id IS NOT NULL))::HUGEINT) < 0) <> (((count(on_time_flag) FILTER (WHERE carrier_id IS NOT NULL))::HUGEINT) < 0) THEN -1 ELSE 1 END) * ((2 * abs(((100 * sum(on_time_flag) FILTER (WHERE carrier_id IS NOT NULL))::HUGEINT)) * 10 + abs(((count(on_time_flag) FILTER (WHERE carrier_id IS NOT NULL))::HUGEINT))) // (2 * abs(((count(on_time_flag) FILTER (WHERE carrier_id IS NOT NULL))::HUGEINT)))) / 10.0 END) AS on_time_pct,
  (CASE WHEN ((1 * 100)::HUGEINT) IS NULL OR ((1 * 100)::HUGEINT) = 0 OR ((sum(((shipping_cost) * 100)::HUGEINT))::HUGEINT) IS NULL THEN NULL ELSE (CASE WHEN (((sum(((shipping_cost) * 100)::HUGEINT))::HUGEINT) < 0) <> (((1 * 100)::HUGEINT) < 0) THEN -1 ELSE 1 END) * ((2 * abs(((sum(((shipping_cost) * 100)::HUGEINT))::HUGEINT)) * 1 + abs(((1 * 100)::HUGEINT))) // (2 * abs(((1 * 100)::HUGEINT)))) / 1.0 END) AS total_shipping_cost,
  (CASE WHEN ((1 * 100)::HUGEINT) IS NULL OR ((1 * 100)::HUGEINT) = 0 OR ((sum(((late_penalty_cost) * 100)::HUGEINT))::HUGEINT) IS NULL THEN NULL ELSE (CASE WHEN (((sum(((late_penalty_cost) * 100)::HUGEINT))::HUGEINT) < 0) <> (((1 * 100)::HUGEINT) < 0) THEN -1 ELSE 1 END) * ((2 * abs(((sum(((late_penalty_cost) * 100)::HUGEINT))::HUGEINT)) * 1 + abs(((1 * 100)::HUGEINT))) // (2 * abs(((1 * 100)::HUGEINT)))) / 1.0 END) AS total_late_penalty_cost
FROM shipments
