-- uses: order_lifecycle
-- Mean hours between consecutive stages per warehouse.
SELECT warehouse_id, count(*)::BIGINT AS shipments,
  (CASE WHEN (((count((epoch_us(picked_ts) - epoch_us(ordered_ts)))) * 3600000000)::HUGEINT) IS NULL OR (((count((epoch_us(picked_ts) - epoch_us(ordered_ts)))) * 3600000000)::HUGEINT) = 0 OR ((sum(((epoch_us(picked_ts) - epoch_us(ordered_ts)))::HUGEINT))::HUGEINT) IS NULL THEN NULL ELSE (CASE WHEN (((sum(((epoch_us(picked_ts) - epoch_us(ordered_ts)))::HUGEINT))::HUGEINT) < 0) <> ((((count((epoch_us(picked_ts) - epoch_us(ordered_ts)))) * 3600000000)::HUGEINT) < 0) THEN -1 ELSE 1 END) * ((2 * abs(((sum(((epoch_us(picked_ts) - epoch_us(ordered_ts)))::HUGEINT))::HUGEINT)) * 100 + abs((((count((epoch_us(picked_ts) - epoch_us(ordered_ts)))) * 3600000000)::HUGEINT))) // (2 * abs((((count((epoch_us(picked_ts) - epoch_us(ordered_ts)))) * 3600000000)::HUGEINT)))) / 100.0 END) AS pick_hours,
  (CASE WHEN (((count((epoch_us(packed_ts) - epoch_us(picked_ts)))) * 3600000000)::HUGEINT) IS NULL OR (((count((epoch_us(packed_ts) - epoch_us(picked_ts)))) * 3600000000)::HUGEINT) = 0 OR ((sum(((epoch_us(packed_ts) - epoch_us(picked_ts)))::HUGEINT))::HUGEINT) IS NULL THEN NULL ELSE (CASE WHEN (((sum(((epoch_us(packed_ts) - epoch_us(picked_ts)))::HUGEINT))::HUGEINT) < 0) <> ((((count((epoch_us(packed_ts) - epoch_us(picked_ts)))) * 3600000000)::HUGEINT) < 0) THEN -1 ELSE 1 END) * ((2 * abs(((sum(((epoch_us(packed_ts) - epoch_us(picked_ts)))::HUGEINT))::HUGEINT)) * 100 + abs((((count((epoch_us(packed_ts) - epoch_us(picked_ts)))) * 3600000000)::HUGEINT))) // (2 * abs((((count((epoch_us(packed_ts) - epoch_us(picked_ts)))) * 3600000000)::HUGEINT)))) / 100.0 END) AS pack_hours,
  (CASE WHEN (((count((epoch_us(shipped_ts) - epoch_us(packed_ts)))) * 3600000000)::HUGEINT) IS NULL OR (((count((epoch_us(shipped_ts) - epoch_us(packed_ts)))) * 3600000000)::HUGEINT) = 0 OR ((sum(((epoch_us(shipped_ts) - epoch_us(packed_ts)))::HUGEINT))::HUGEINT) IS NULL THEN NULL ELSE (CASE WHEN (((sum(((epoch_us(shipped_ts) - epoch_us(packed_ts)))::HUGEINT))::HUGEINT) < 0) <> ((((count((epoch_us(shipped_ts) - epoch_us(packed_ts)))) * 3600000000)::HUGEINT) < 0) THEN -1 ELSE 1 END) * ((2 * abs(((sum(((epoch_us(shipped_ts) - epoch_us(packed_ts)))::HUGEINT))::HUGEINT)) * 100 + abs((((count((epoch_us(shipped_ts) - epoch_us(packed_ts)))) * 3600000000)::HUGEINT))) // (2 * abs((((count((epoch_us(shipped_ts) - epoch_us(packed_ts)))) * 3600000000)::HUGEINT)))) / 100.0 END) AS handover_hours,
  (CASE WHEN (((count((epoch_us(in_transit_ts) - epoch_us(shipped_ts)))) * 3600000000)::HUGEINT) IS NULL OR (((count((epoch_us(in_transit_ts) - epoch_us(shipped_ts)))) * 3600000000)::HUGEINT) = 0 OR ((sum(((epoch_us(in_transit_ts) - epoch_us(shipped_ts)))::HUGEINT))::HUGEINT) IS NULL THEN NULL ELSE (CASE WHEN (((sum(((epoch_us(in_transit_ts) - epoch_us(shipped_ts)))::HUGEINT))::HUGEINT) < 0) <> ((((count((epoch_us(in_transit_ts) - epoch_us(shipped_ts)))) * 3600000000)::HUGEINT) < 0) THEN -1 ELSE 1 END) * ((2 * abs(((sum(((epoch_us(in_transit_ts) - epoch_us(shipped_ts)))::HUGEINT))::HUGEINT)) * 100 + abs((((count((epoch_us(in_transit_ts) - epoch_us(shipped_ts)))) * 3600000000)::HUGEINT))) // (2 * abs((((count((epoch_us(in_transit_ts) - epoch_us(shipped_ts)))) * 3600000000)::HUGEINT)))) / 100.0 END) AS first_scan_hours,
  (CASE WHEN (((count((epoch_us(delivered_ts) - epoch_us(in_transit_ts)))) * 3600000000)::HUGEINT) IS NULL OR (((count((epoch_us(delivered_ts) - epoch_us(in_transit_ts)))) * 3600000000)::HUGEINT) = 0 OR ((sum(((epoch_us(delivered_ts) - epoch_us(in_transit_ts)))::HUGEINT))::HUGEINT) IS NULL THEN NULL ELSE (CASE WHEN (((sum(((epoch_us(delivered_ts) - epoch_us(in_transit_ts)))::HUGEINT))::HUGEINT) < 0) <> ((((count((epoch_us(delivered_ts) - epoch_us(in_transit_ts)))) * 3600000000)::HUGEINT) < 0) THEN -1 ELSE 1 END) * ((2 * abs(((sum(((epoch_us(delivered_ts) - epoch_us(in_transit_ts)))::HUGEINT))::HUGEINT)) * 100 + abs((((count((epoch_us(delivered_ts) - epoch_us(in_transit_ts)))) * 3600000000)::HUGEINT))) // (2 * abs((((count((epoch_us(delivered_ts) - epoch_us(in_transit_ts)))) * 3600000000)::HUGEINT)))) / 100.0 END) AS last_leg_hours
FROM order_lifecycle GROUP BY 1
