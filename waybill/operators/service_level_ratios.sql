-- uses: service_level_comparison
-- Express against Economy: cost multiple and on-time multiple.
SELECT (CASE WHEN ((max(CASE WHEN service_level = 'Economy' THEN ((avg_cost_per_shipment)::DECIMAL(38,2) * 100)::HUGEINT END))::HUGEINT) IS NULL OR ((max(CASE WHEN service_level = 'Economy' THEN ((avg_cost_per_shipment)::DECIMAL(38,2) * 100)::HUGEINT END))::HUGEINT) = 0 OR ((max(CASE WHEN service_level = 'Express' THEN ((avg_cost_per_shipment)::DECIMAL(38,2) * 100)::HUGEINT END))::HUGEINT) IS NULL THEN NULL ELSE (CASE WHEN (((max(CASE WHEN service_level = 'Express' THEN ((avg_cost_per_shipment)::DECIMAL(38,2) * 100)::HUGEINT END))::HUGEINT) < 0) <> (((max(CASE WHEN service_level = 'Economy' THEN ((avg_cost_per_shipment)::DECIMAL(38,2) * 100)::HUGEINT END))::HUGEINT) < 0) THEN -1 ELSE 1 END) * ((2 * abs(((max(CASE WHEN service_level = 'Express' THEN ((avg_cost_per_shipment)::DECIMAL(38,2) * 100)::HUGEINT END))::HUGEINT)) * 10 + abs(((max(CASE WHEN service_level = 'Economy' THEN ((avg_cost_per_shipment)::DECIMAL(38,2) * 100)::HUGEINT END))::HUGEINT))) // (2 * abs(((max(CASE WHEN service_level = 'Economy' THEN ((avg_cost_per_shipment)::DECIMAL(38,2) * 100)::HUGEINT END))::HUGEINT)))) / 10.0 END) AS cost_multiple,
  (CASE WHEN ((max(CASE WHEN service_level = 'Express' THEN ((avg_otd_pct)::DECIMAL(38,2) * 100)::HUGEINT END))::HUGEINT) IS NULL OR ((max(CASE WHEN service_level = 'Express' THEN ((avg_otd_pct)::DECIMAL(38,2) * 100)::HUGEINT END))::HUGEINT) = 0 OR ((max(CASE WHEN service_level = 'Economy' THEN ((avg_otd_pct)::DECIMAL(38,2) * 100)::HUGEINT END))::HUGEINT) IS NULL THEN NULL ELSE (CASE WHEN (((max(CASE WHEN service_level = 'Economy' THEN ((avg_otd_pct)::DECIMAL(38,2) * 100)::HUGEINT END))::HUGEINT) < 0) <> (((max(CASE WHEN service_level = 'Express' THEN ((avg_otd_pct)::DECIMAL(38,2) * 100)::HUGEINT END))::HUGEINT) < 0) THEN -1 ELSE 1 END) * ((2 * abs(((max(CASE WHEN service_level = 'Economy' THEN ((avg_otd_pct)::DECIMAL(38,2) * 100)::HUGEINT END))::HUGEINT)) * 10 + abs(((max(CASE WHEN service_level = 'Express' THEN ((avg_otd_pct)::DECIMAL(38,2) * 100)::HUGEINT END))::HUGEINT))) // (2 * abs(((max(CASE WHEN service_level = 'Express' THEN ((avg_otd_pct)::DECIMAL(38,2) * 100)::HUGEINT END))::HUGEINT)))) / 10.0 END) AS otd_multiple
FROM service_level_comparison
