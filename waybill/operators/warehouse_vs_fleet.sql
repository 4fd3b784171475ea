-- uses: order_lifecycle
-- Each warehouse beside the whole fleet.
SELECT warehouse_id, warehouse_name,
  (CASE WHEN (((dn) * 3600000000)::HUGEINT) IS NULL OR (((dn) * 3600000000)::HUGEINT) = 0 OR ((ds)::HUGEINT) IS NULL THEN NULL ELSE (CASE WHEN (((ds)::HUGEINT) < 0) <> ((((dn) * 3600000000)::HUGEINT) < 0) THEN -1 ELSE 1 END) * ((2 * abs(((ds)::HUGEINT)) * 100 + abs((((dn) * 3600000000)::HUGEINT))) // (2 * abs((((dn) * 3600000000)::HUGEINT)))) / 100.0 END) AS avg_dwell_hours,
  (CASE WHEN (((sum(dn) OVER ()) * 3600000000)::HUGEINT) IS NULL OR (((sum(dn) OVER ()) * 3600000000)::HUGEINT) = 0 OR ((sum(ds) OVER ())::HUGEINT) IS NULL THEN NULL ELSE (CASE WHEN (((sum(ds) OVER ())::HUGEINT) < 0) <> ((((sum(dn) OVER ()) * 3600000000)::HUGEINT) < 0) THEN -1 ELSE 1 END) * ((2 * abs(((sum(ds) OVER ())::HUGEINT)) * 100 + abs((((sum(dn) OVER ()) * 3600000000)::HUGEINT))) // (2 * abs((((sum(dn) OVER ()) * 3600000000)::HUGEINT)))) / 100.0 END) AS fleet_dwell_hours,
  CASE WHEN dn > 0 THEN (CASE WHEN ((dn * sum(ds) OVER ())::HUGEINT) IS NULL OR ((dn * sum(ds) OVER ())::HUGEINT) = 0 OR ((100 * (ds * sum(dn) OVER () - sum(ds) OVER () * dn))::HUGEINT) IS NULL THEN NULL ELSE (CASE WHEN (((100 * (ds * sum(dn) OVER () - sum(ds) OVER () * dn))::HUGEINT) < 0) <> (((dn * sum(ds) OVER ())::HUGEINT) < 0) THEN -1 ELSE 1 END) * ((2 * abs(((100 * (ds * sum(dn) OVER () - sum(ds) OVER () * dn))::HUGEINT)) * 10 + abs(((dn * sum(ds) OVER ())::HUGEINT))) // (2 * abs(((dn * sum(ds) OVER ())::HUGEINT)))) / 10.0 END) END AS dwell_gap_pct,
  (CASE WHEN ((fn)::HUGEINT) IS NULL OR ((fn)::HUGEINT) = 0 OR ((100 * fs)::HUGEINT) IS NULL THEN NULL ELSE (CASE WHEN (((100 * fs)::HUGEINT) < 0) <> (((fn)::HUGEINT) < 0) THEN -1 ELSE 1 END) * ((2 * abs(((100 * fs)::HUGEINT)) * 100 + abs(((fn)::HUGEINT))) // (2 * abs(((fn)::HUGEINT)))) / 100.0 END) AS on_time_pct,
  (CASE WHEN ((sum(fn) OVER ())::HUGEINT) IS NULL OR ((sum(fn) OVER ())::HUGEINT) = 0 OR ((100 * sum(fs) OVER ())::HUGEINT) IS NULL THEN NULL ELSE (CASE WHEN (((100 * sum(fs) OVER ())::HUGEINT) < 0) <> (((sum(fn) OVER ())::HUGEINT) < 0) THEN -1 ELSE 1 END) * ((2 * abs(((100 * sum(fs) OVER ())::HUGEINT)) * 100 + abs(((sum(fn) OVER ())::HUGEINT))) // (2 * abs(((sum(fn) OVER ())::HUGEINT)))) / 100.0 END) AS fleet_on_time_pct
FROM (
  SELECT warehouse_id, warehouse_name, sum(dwell_us::HUGEINT) AS ds, count(dwell_us) AS dn,
    sum(on_time_flag) AS fs, count(on_time_flag) AS fn
  FROM (SELECT *,
  (epoch_us(shipped_ts) - epoch_us(ordered_ts)) AS dwell_us,
  (epoch_us(delivered_ts) - epoch_us(shipped_ts)) AS transit_us,
  (epoch_us(delivered_ts) - epoch_us(ordered_ts)) AS fulfil_us,
  (epoch_us(actual_delivery_ts) - epoch_us(promised_delivery_ts)) AS breach_us FROM order_lifecycle) x GROUP BY warehouse_id, warehouse_name) g
