-- uses: order_lifecycle
-- Lane by carrier cells.
SELECT lane_id, carrier_id, count(*)::BIGINT AS shipments, (CASE WHEN (((count(transit_us)) * 86400000000)::HUGEINT) IS NULL OR (((count(transit_us)) * 86400000000)::HUGEINT) = 0 OR ((sum((transit_us)::HUGEINT))::HUGEINT) IS NULL THEN NULL ELSE (CASE WHEN (((sum((transit_us)::HUGEINT))::HUGEINT) < 0) <> ((((count(transit_us)) * 86400000000)::HUGEINT) < 0) THEN -1 ELSE 1 END) * ((2 * abs(((sum((transit_us)::HUGEINT))::HUGEINT)) * 100 + abs((((count(transit_us)) * 86400000000)::HUGEINT))) // (2 * abs((((count(transit_us)) * 86400000000)::HUGEINT)))) / 100.0 END) AS avg_transit_days,
  (CASE WHEN (((count(drag_us)) * 86400000000)::HUGEINT) IS NULL OR (((count(drag_us)) * 86400000000)::HUGEINT) = 0 OR ((sum((drag_us)::HUGEINT))::HUGEINT) IS NULL THEN NULL ELSE (CASE WHEN (((sum((drag_us)::HUGEINT))::HUGEINT) < 0) <> ((((count(drag_us)) * 86400000000)::HUGEINT) < 0) THEN -1 ELSE 1 END) * ((2 * abs(((sum((drag_us)::HUGEINT))::HUGEINT)) * 100 + abs((((count(drag_us)) * 86400000000)::HUGEINT))) // (2 * abs((((count(drag_us)) * 86400000000)::HUGEINT)))) / 100.0 END) AS transit_drag_days, (CASE WHEN ((count(on_time_flag))::HUGEINT) IS NULL OR ((count(on_time_flag))::HUGEINT) = 0 OR ((100 * sum(on_time_flag))::HUGEINT) IS NULL THEN NULL ELSE (CASE WHEN (((100 * sum(on_time_flag))::HUGEINT) < 0) <> (((count(on_time_flag))::HUGEINT) < 0) THEN -1 ELSE 1 END) * ((2 * abs(((100 * sum(on_time_flag))::HUGEINT)) * 100 + abs(((count(on_time_flag))::HUGEINT))) // (2 * abs(((count(on_time_flag))::HUGEINT)))) / 100.0 END) AS otd_pct,
  sum(late_penalty_cost)::DECIMAL(38,2) AS penalty_paid
FROM (SELECT *,
  (epoch_us(shipped_ts) - epoch_us(ordered_ts)) AS dwell_us,
  (epoch_us(delivered_ts) - epoch_us(shipped_ts)) AS transit_us,
  (epoch_us(delivered_ts) - epoch_us(ordered_ts)) AS fulfil_us,
  (epoch_us(actual_delivery_ts) - epoch_us(promised_delivery_ts)) AS breach_us, (epoch_us(delivered_ts) - epoch_us(shipped_ts)) - ((baseline_transit_days::DECIMAL(38,2)) * 86400000000)::HUGEINT AS drag_us FROM order_lifecycle) x GROUP BY 1, 2
