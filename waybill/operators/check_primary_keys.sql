-- Repeated key values per table.
SELECT 'warehouses' AS table_name, 'warehouse_id' AS key_column, coalesce(sum(n - 1), 0)::BIGINT AS bad_rows, count(*) FILTER (WHERE n > 1)::BIGINT AS repeated_keys FROM (SELECT warehouse_id, count(*) AS n FROM warehouses WHERE warehouse_id IS NOT NULL GROUP BY warehouse_id) g
UNION ALL
SELECT 'carriers' AS table_name, 'carrier_id' AS key_column, coalesce(sum(n - 1), 0)::BIGINT AS bad_rows, count(*) FILTER (WHERE n > 1)::BIGINT AS repeated_keys FROM (SELECT carrier_id, count(*) AS n FROM carriers WHERE carrier_id IS NOT NULL GROUP BY carrier_id) g
UNION ALL
SELECT 'lanes' AS table_name, 'lane_id' AS key_column, coalesce(sum(n - 1), 0)::BIGINT AS bad_rows, count(*) FILTER (WHERE n > 1)::BIGINT AS repeated_keys FROM (SELECT lane_id, count(*) AS n FROM lanes WHERE lane_id IS NOT NULL GROUP BY lane_id) g
UNION ALL
SELECT 'shop_orders' AS table_name, 'order_id' AS key_column, coalesce(sum(n - 1), 0)::BIGINT AS bad_rows, count(*) FILTER (WHERE n > 1)::BIGINT AS repeated_keys FROM (SELECT order_id, count(*) AS n FROM shop_orders WHERE order_id IS NOT NULL GROUP BY order_id) g
UNION ALL
SELECT 'shipments' AS table_name, 'shipment_id' AS key_column, coalesce(sum(n - 1), 0)::BIGINT AS bad_rows, count(*) FILTER (WHERE n > 1)::BIGINT AS repeated_keys FROM (SELECT shipment_id, count(*) AS n FROM shipments WHERE shipment_id IS NOT NULL GROUP BY shipment_id) g
UNION ALL
SELECT 'stage_events' AS table_name, 'event_id' AS key_column, coalesce(sum(n - 1), 0)::BIGINT AS bad_rows, count(*) FILTER (WHERE n > 1)::BIGINT AS repeated_keys FROM (SELECT event_id, count(*) AS n FROM stage_events WHERE event_id IS NOT NULL GROUP BY event_id) g
