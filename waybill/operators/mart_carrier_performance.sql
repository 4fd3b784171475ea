-- uses: order_lifecycle
-- Carrier mart; shipments without a carrier are left out.
SELECT carrier_id, carrier_name, service_level, sla_days,
  count(*)::BIGINT AS shipments,
  sum(on_time_flag)::BIGINT AS on_time_shipments,
  (CASE WHEN ((count(on_time_flag))::HUGEINT) IS NULL OR ((count(on_time_flag))::HUGEINT) = 0 OR ((100 * sum(on_time_flag))::HUGEINT) IS NULL THEN NULL ELSE (CASE WHEN (((100 * sum(on_time_flag))::HUGEINT) < 0) <> (((count(on_time_flag))::HUGEINT) < 0) THEN -1 ELSE 1 END) * ((2 * abs(((100 * sum(on_time_flag))::HUGEINT)) * 100 + abs(((count(on_time_flag))::HUGEINT))) // (2 * abs(((count(on_time_flag))::HUGEINT)))) / 100.0 END) AS on_time_pct,
  (CASE WHEN (((count(transit_us)) * 86400000000)::HUGEINT) IS NULL OR (((count(transit_us)) * 86400000000)::HUGEINT) = 0 OR ((sum((transit_us)::HUGEINT))::HUGEINT) IS NULL THEN NULL ELSE (CASE WHEN (((sum((transit_us)::HUGEINT))::HUGEINT) < 0) <> ((((count(transit_us)) * 86400000000)::HUGEINT) < 0) THEN -1 ELSE 1 END) * ((2 * abs(((sum((transit_us)::HUGEINT))::HUGEINT)) * 100 + abs((((count(transit_us)) * 86400000000)::HUGEINT))) // (2 * abs((((count(transit_us)) * 86400000000)::HUGEINT)))) / 100.0 END) AS avg_transit_days,
  (CASE WHEN (((count(breach_us)) * 86400000000)::HUGEINT) IS NULL OR (((count(breach_us)) * 86400000000)::HUGEINT) = 0 OR ((sum((breach_us)::HUGEINT))::HUGEINT) IS NULL THEN NULL ELSE (CASE WHEN (((sum((breach_us)::HUGEINT))::HUGEINT) < 0) <> ((((count(breach_us)) * 86400000000)::HUGEINT) < 0) THEN -1 ELSE 1 END) * ((2 * abs(((sum((breach_us)::HUGEINT))::HUGEINT)) * 100 + abs((((count(breach_us)) * 86400000000)::HUGEINT))) // (2 * abs((((count(breach_us)) * 86400000000)::HUGEINT)))) / 100.0 END) AS avg_breach_days,
  (CASE WHEN (((count(shipping_cost)) * 100)::HUGEINT) IS NULL OR (((count(shipping_cost)) * 100)::HUGEINT) = 0 OR ((sum(((shipping_cost) * 100)::HUGEINT))::HUGEINT) IS NULL THEN NULL ELSE (CASE WHEN (((sum(((shipping_cost) * 100)::HUGEINT))::HUGEINT) < 0) <> ((((count(shipping_cost)) * 100)::HUGEINT) < 0) THEN -1 ELSE 1 END) * ((2 * abs(((sum(((shipping_cost) * 100)::HUGEINT))::HUGEINT)) * 100 + abs((((count(shipping_cost)) * 100)::HUGEINT))) // (2 * abs((((count(shipping_cost)) * 100)::HUGEINT)))) / 100.0 END) AS avg_shipping_cost,
  (CASE WHEN ((1 * 100)::HUGEINT) IS NULL OR ((1 * 100)::HUGEINT) = 0 OR ((sum(((shipping_cost) * 100)::HUGEINT))::HUGEINT) IS NULL THEN NULL ELSE (CASE WHEN (((sum(((shipping_cost) * 100)::HUGEINT))::HUGEINT) < 0) <> (((1 * 100)::HUGEINT) < 0) THEN -1 ELSE 1 END) * ((2 * abs(((sum(((shipping_cost) * 100)::HUGEINT))::HUGEINT)) * 1 + abs(((1 * 100)::HUGEINT))) // (2 * abs(((1 * 100)::HUGEINT)))) / 1.0 END) AS total_shipping_spend,
  (CASE WHEN ((1 * 100)::HUGEINT) IS NULL OR ((1 * 100)::HUGEINT) = 0 OR ((sum(((late_penalty_cost) * 100)::HUGEINT))::HUGEINT) IS NULL THEN NULL ELSE (CASE WHEN (((sum(((late_penalty_cost) * 100)::HUGEINT))::HUGEINT) < 0) <> (((1 * 100)::HUGEINT) < 0) THEN -1 ELSE 1 END) * ((2 * abs(((sum(((late_penalty_cost) * 100)::HUGEINT))::HUGEINT)) * 1 + abs(((1 * 100)::HUGEINT))) // (2 * abs(((1 * 100)::HUGEINT)))) / 1.0 END) AS total_penalty_paid,
  (CASE WHEN ((sum(((shipping_cost) * 100)::HUGEINT))::HUGEINT) IS NULL OR ((sum(((shipping_cost) * 100)::HUGEINT))::HUGEINT) = 0 OR ((100 * sum(((late_penalty_cost) * 100)::HUGEINT))::HUGEINT) IS NULL THEN NULL ELSE (CASE WHEN (((100 * sum(((late_penalty_cost) * 100)::HUGEINT))::HUGEINT) < 0) <> (((sum(((shipping_cost) * 100)::HUGEINT))::HUGEINT) < 0) THEN -1 ELSE 1 END) * ((2 * abs(((100 * sum(((late_penalty_cost) * 100)::HUGEINT))::HUGEINT)) * 100 + abs(((sum(((shipping_cost) * 100)::HUGEINT))::HUGEINT))) // (2 * abs(((sum(((shipping_cost) * 100)::HUGEINT))::HUGEINT)))) / 100.0 END) AS penalty_pct_of_spend
FROM (SELECT *,
  (epoch_us(shipped_ts) - epoch_us(ordered_ts)) AS dwell_us,
  (epoch_us(delivered_ts) - epoch_us(shipped_ts)) AS transit_us,
  (epoch_us(delivered_ts) - epoch_us(ordered_ts)) AS fulfil_us,
  (epoch_us(actual_delivery_ts) - epoch_us(promised_delivery_ts)) AS breach_us FROM order_lifecycle) x
WHERE carrier_id IS NOT NULL
GROUP BY carrier_id, carrier_name, service_level, sla_days
