-- uses: mart_carrier_performance
-- Unweighted means over the carriers of each service level.
SELECT (row_number() OVER (ORDER BY avg_otd_pct DESC NULLS FIRST, service_level ASC NULLS FIRST))::INTEGER AS rank, *
FROM (
  SELECT service_level, count(*)::BIGINT AS carriers, sum(shipments)::BIGINT AS total_shipments,
    (CASE WHEN (((count(on_time_pct)) * 100)::HUGEINT) IS NULL OR (((count(on_time_pct)) * 100)::HUGEINT) = 0 OR ((sum(((on_time_pct)::DECIMAL(38,2) * 100)::HUGEINT))::HUGEINT) IS NULL THEN NULL ELSE (CASE WHEN (((sum(((on_time_pct)::DECIMAL(38,2) * 100)::HUGEINT))::HUGEINT) < 0) <> ((((count(on_time_pct)) * 100)::HUGEINT) < 0) THEN -1 ELSE 1 END) * ((2 * abs(((sum(((on_time_pct)::DECIMAL(38,2) * 100)::HUGEINT))::HUGEINT)) * 100 + abs((((count(on_time_pct)) * 100)::HUGEINT))) // (2 * abs((((count(on_time_pct)) * 100)::HUGEINT)))) / 100.0 END) AS avg_otd_pct,
    (CASE WHEN (((count(avg_shipping_cost)) * 100)::HUGEINT) IS NULL OR (((count(avg_shipping_cost)) * 100)::HUGEINT) = 0 OR ((sum(((avg_shipping_cost)::DECIMAL(38,2) * 100)::HUGEINT))::HUGEINT) IS NULL THEN NULL ELSE (CASE WHEN (((sum(((avg_shipping_cost)::DECIMAL(38,2) * 100)::HUGEINT))::HUGEINT) < 0) <> ((((count(avg_shipping_cost)) * 100)::HUGEINT) < 0) THEN -1 ELSE 1 END) * ((2 * abs(((sum(((avg_shipping_cost)::DECIMAL(38,2) * 100)::HUGEINT))::HUGEINT)) * 100 + abs((((count(avg_shipping_cost)) * 100)::HUGEINT))) // (2 * abs((((count(avg_shipping_cost)) * 100)::HUGEINT)))) / 100.0 END) AS avg_cost_per_shipment,
    sum(total_penalty_paid) AS total_penalty_paid
  FROM mart_carrier_performance GROUP BY service_level) g
