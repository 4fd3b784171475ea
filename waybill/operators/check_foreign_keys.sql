-- Dangling references, written as outer join and IS NULL.
SELECT 'lanes' AS table_name, 'origin_warehouse_id' AS column_name, 'warehouses' AS parent_table, count(*)::BIGINT AS bad_rows FROM lanes c LEFT JOIN (SELECT DISTINCT warehouse_id FROM warehouses) p ON p.warehouse_id = c.origin_warehouse_id WHERE c.origin_warehouse_id IS NOT NULL AND p.warehouse_id IS NULL
UNION ALL
SELECT 'shop_orders' AS table_name, 'warehouse_id' AS column_name, 'warehouses' AS parent_table, count(*)::BIGINT AS bad_rows FROM shop_orders c LEFT JOIN (SELECT DISTINCT warehouse_id FROM warehouses) p ON p.warehouse_id = c.warehouse_id WHERE c.warehouse_id IS NOT NULL AND p.warehouse_id IS NULL
UNION ALL
SELECT 'shipments' AS table_name, 'order_id' AS column_name, 'shop_orders' AS parent_table, count(*)::BIGINT AS bad_rows FROM shipments c LEFT JOIN (SELECT DISTINCT order_id FROM shop_orders) p ON p.order_id = c.order_id WHERE c.order_id IS NOT NULL AND p.order_id IS NULL
UNION ALL
SELECT 'shipments' AS table_name, 'carrier_id' AS column_name, 'carriers' AS parent_table, count(*)::BIGINT AS bad_rows FROM shipments c LEFT JOIN (SELECT DISTINCT carrier_id FROM carriers) p ON p.carrier_id = c.carrier_id WHERE c.carrier_id IS NOT NULL AND p.carrier_id IS NULL
UNION ALL
SELECT 'shipments' AS table_name, 'lane_id' AS column_name, 'lanes' AS parent_table, count(*)::BIGINT AS bad_rows FROM shipments c LEFT JOIN (SELECT DISTINCT lane_id FROM lanes) p ON p.lane_id = c.lane_id WHERE c.lane_id IS NOT NULL AND p.lane_id IS NULL
