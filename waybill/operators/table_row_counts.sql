-- uses: dedupe_orders
-- Rows per base table as loaded.
SELECT 'carriers' AS table_name, count(*)::BIGINT AS row_count FROM carriers
UNION ALL SELECT 'lanes', count(*)::BIGINT FROM lanes
UNION ALL SELECT 'shipments', count(*)::BIGINT FROM shipments
UNION ALL SELECT 'shop_orders', count(*)::BIGINT FROM dedupe_orders
UNION ALL SELECT 'stage_events', count(DISTINCT event_id)::BIGINT FROM stage_events
UNION ALL SELECT 'warehouses', count(*)::BIGINT FROM warehouses
