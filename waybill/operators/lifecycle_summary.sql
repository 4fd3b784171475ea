-- uses: order_lifecycle
-- One-row summary of clean journeys.
SELECT count(*)::BIGINT AS total_shipments_clean,
  (CASE WHEN ((count(on_time_flag))::HUGEINT) IS NULL OR ((count(on_time_flag))::HUGEINT) = 0 OR ((100 * sum(on_time_flag))::HUGEINT) IS NULL THEN NULL ELSE (CASE WHEN (((100 * sum(on_time_flag))::HUGEINT) < 0) <> (((count(on_time_flag))::HUGEINT) < 0) THEN -1 ELSE 1 END) * ((2 * abs(((100 * sum(on_time_flag))::HUGEINT)) * 10 + abs(((count(on_time_flag))::HUGEINT))) // (2 * abs(((count(on_time_flag))::HUGEINT)))) / 10.0 END) AS on_time_pct,
  (CASE WHEN (((count(transit_us)) * 86400000000)::HUGEINT) IS NULL OR (((count(transit_us)) * 86400000000)::HUGEINT) = 0 OR ((sum((transit_us)::HUGEINT))::HUGEINT) IS NULL THEN NULL ELSE (CASE WHEN (((sum((transit_us)::HUGEINT))::HUGEINT) < 0) <> ((((count(transit_us)) * 86400000000)::HUGEINT) < 0) THEN -1 ELSE 1 END) * ((2 * abs(((sum((transit_us)::HUGEINT))::HUGEINT)) * 100 + abs((((count(transit_us)) * 86400000000)::HUGEINT))) // (2 * abs((((count(transit_us)) * 86400000000)::HUGEINT)))) / 100.0 END) AS avg_transit_days,
  (CASE WHEN (((count(dwell_us)) * 3600000000)::HUGEINT) IS NULL OR (((count(dwell_us)) * 3600000000)::HUGEINT) = 0 OR ((sum((dwell_us)::HUGEINT))::HUGEINT) IS NULL THEN NULL ELSE (CASE WHEN (((sum((dwell_us)::HUGEINT))::HUGEINT) < 0) <> ((((count(dwell_us)) * 3600000000)::HUGEINT) < 0) THEN -1 ELSE 1 END) * ((2 * abs(((sum((dwell_us)::HUGEINT))::HUGEINT)) * 10 + abs((((count(dwell_us)) * 3600000000)::HUGEINT))) // (2 * abs((((count(dwell_us)) * 3600000000)::HUGEINT)))) / 10.0 END) AS avg_warehouse_dwell_hours,
  (CASE WHEN ((1 * 100)::HUGEINT) IS NULL OR ((1 * 100)::HUGEINT) = 0 OR ((sum(((total_shipment_cost) * 100)::HUGEINT))::HUGEINT) IS NULL THEN NULL ELSE (CASE WHEN (((sum(((total_shipment_cost) * 100)::HUGEINT))::HUGEINT) < 0) <> (((1 * 100)::HUGEINT) < 0) THEN -1 ELSE 1 END) * ((2 * abs(((sum(((total_shipment_cost) * 100)::HUGEINT))::HUGEINT)) * 1 + abs(((1 * 100)::HUGEINT))) // (2 * abs(((1 * 100)::HUGEINT)))) / 1.0 END) AS total_logistics_spend,
  (CASE WHEN ((1 * 100)::HUGEINT) IS NULL OR ((1 * 100)::HUGEINT) = 0 OR ((sum(((late_penalty_cost) * 100)::HUGEINT))::HUGEINT) IS NULL THEN NULL ELSE (CASE WHEN (((sum(((late_penalty_cost) * 100)::HUGEINT))::HUGEINT) < 0) <> (((1 * 100)::HUGEINT) < 0) THEN -1 ELSE 1 END) * ((2 * abs(((sum(((late_penalty_cost) * 100)::HUGEINT))::HUGEINT)) * 1 + abs(((1 * 100)::HUGEINT))) // (2 * abs(((1 * 100)::HUGEINT)))) / 1.0 END) AS total_late_penalties
FROM (SELECT *,
  (epoch_us(shipped_ts) - epoch_us(ordered_ts)) AS dwell_us,
  (epoch_us(delivered_ts) - epoch_us(shipped_ts)) AS transit_us,
  (epoch_us(delivered_ts) - epoch_us(ordered_ts)) AS fulfil_us,
  (epoch_us(actual_delivery_ts) - epoch_us(promised_delivery_ts)) AS breach_us FROM order_lifecycle) x
