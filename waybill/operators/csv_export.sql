-- Rows written per exported table, repeats included.
SELECT 'warehouses' AS table_name, count(*)::BIGINT AS rows_written FROM warehouses
UNION ALL SELECT 'carriers', count(*)::BIGINT FROM carriers
UNION ALL SELECT 'lanes', count(*)::BIGINT FROM lanes
UNION ALL SELECT 'shop_orders', count(*)::BIGINT FROM shop_orders
UNION ALL SELECT 'shipments', count(*)::BIGINT FROM shipments
UNION ALL SELECT 'stage_events', count(*)::BIGINT FROM stage_events
