-- NOT NULL and length violations per column.
SELECT 'warehouses' AS table_name, 'warehouse_id' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE warehouse_id IS NULL)::BIGINT AS bad_rows FROM warehouses
UNION ALL
SELECT 'warehouses', 'warehouse_name', 'not_null', count(*) FILTER (WHERE warehouse_name IS NULL)::BIGINT FROM warehouses
UNION ALL
SELECT 'warehouses', 'region', 'not_null', count(*) FILTER (WHERE region IS NULL)::BIGINT FROM warehouses
UNION ALL
SELECT 'warehouses', 'state', 'not_null', count(*) FILTER (WHERE state IS NULL)::BIGINT FROM warehouses
UNION ALL
SELECT 'warehouses', 'warehouse_id', 'max_length', count(*) FILTER (WHERE length(warehouse_id) > 10)::BIGINT FROM warehouses
UNION ALL
SELECT 'warehouses', 'warehouse_name', 'max_length', count(*) FILTER (WHERE length(warehouse_name) > 50)::BIGINT FROM warehouses
UNION ALL
SELECT 'warehouses', 'region', 'max_length', count(*) FILTER (WHERE length(region) > 20)::BIGINT FROM warehouses
UNION ALL
SELECT 'warehouses', 'state', 'max_length', count(*) FILTER (WHERE length(state) > 2)::BIGINT FROM warehouses
UNION ALL
SELECT 'carriers', 'carrier_id', 'not_null', count(*) FILTER (WHERE carrier_id IS NULL)::BIGINT FROM carriers
UNION ALL
SELECT 'carriers', 'carrier_name', 'not_null', count(*) FILTER (WHERE carrier_name IS NULL)::BIGINT FROM carriers
UNION ALL
SELECT 'carriers', 'service_level', 'not_null', count(*) FILTER (WHERE service_level IS NULL)::BIGINT FROM carriers
UNION ALL
SELECT 'carriers', 'sla_days', 'not_null', count(*) FILTER (WHERE sla_days IS NULL)::BIGINT FROM carriers
UNION ALL
SELECT 'carriers', 'base_cost', 'not_null', count(*) FILTER (WHERE base_cost IS NULL)::BIGINT FROM carriers
UNION ALL
SELECT 'carriers', 'carrier_id', 'max_length', count(*) FILTER (WHERE length(carrier_id) > 10)::BIGINT FROM carriers
UNION ALL
SELECT 'carriers', 'carrier_name', 'max_length', count(*) FILTER (WHERE length(carrier_name) > 50)::BIGINT FROM carriers
UNION ALL
SELECT 'carriers', 'service_level', 'max_length', count(*) FILTER (WHERE length(service_level) > 20)::BIGINT FROM carriers
UNION ALL
SELECT 'lanes', 'lane_id', 'not_null', count(*) FILTER (WHERE lane_id IS NULL)::BIGINT FROM lanes
UNION ALL
SELECT 'lanes', 'origin_warehouse_id', 'not_null', count(*) FILTER (WHERE origin_warehouse_id IS NULL)::BIGINT FROM lanes
UNION ALL
SELECT 'lanes', 'dest_region', 'not_null', count(*) FILTER (WHERE dest_region IS NULL)::BIGINT FROM lanes
UNION ALL
SELECT 'lanes', 'baseline_transit_days', 'not_null', count(*) FILTER (WHERE baseline_transit_days IS NULL)::BIGINT FROM lanes
UNION ALL
SELECT 'lanes', 'lane_id', 'max_length', count(*) FILTER (WHERE length(lane_id) > 10)::BIGINT FROM lanes
UNION ALL
SELECT 'lanes', 'origin_warehouse_id', 'max_length', count(*) FILTER (WHERE length(origin_warehouse_id) > 10)::BIGINT FROM lanes
UNION ALL
SELECT 'lanes', 'dest_region', 'max_length', count(*) FILTER (WHERE length(dest_region) > 20)::BIGINT FROM lanes
UNION ALL
SELECT 'shop_orders', 'order_id', 'not_null', count(*) FILTER (WHERE order_id IS NULL)::BIGINT FROM shop_orders
UNION ALL
SELECT 'shop_orders', 'order_ts', 'not_null', count(*) FILTER (WHERE order_ts IS NULL)::BIGINT FROM shop_orders
UNION ALL
SELECT 'shop_orders', 'warehouse_id', 'not_null', count(*) FILTER (WHERE warehouse_id IS NULL)::BIGINT FROM shop_orders
UNION ALL
SELECT 'shop_orders', 'dest_region', 'not_null', count(*) FILTER (WHERE dest_region IS NULL)::BIGINT FROM shop_orders
UNION ALL
SELECT 'shop_orders', 'product_category', 'not_null', count(*) FILTER (WHERE product_category IS NULL)::BIGINT FROM shop_orders
UNION ALL
SELECT 'shop_orders', 'order_value', 'not_null', count(*) FILTER (WHERE order_value IS NULL)::BIGINT FROM shop_orders
UNION ALL
SELECT 'shop_orders', 'units', 'not_null', count(*) FILTER (WHERE units IS NULL)::BIGINT FROM shop_orders
UNION ALL
SELECT 'shop_orders', 'order_id', 'max_length', count(*) FILTER (WHERE length(order_id) > 15)::BIGINT FROM shop_orders
UNION ALL
SELECT 'shop_orders', 'warehouse_id', 'max_length', count(*) FILTER (WHERE length(warehouse_id) > 10)::BIGINT FROM shop_orders
UNION ALL
SELECT 'shop_orders', 'dest_region', 'max_length', count(*) FILTER (WHERE length(dest_region) > 20)::BIGINT FROM shop_orders
UNION ALL
SELECT 'shop_orders', 'product_category', 'max_length', count(*) FILTER (WHERE length(product_category) > 30)::BIGINT FROM shop_orders
UNION ALL
SELECT 'shipments', 'shipment_id', 'not_null', count(*) FILTER (WHERE shipment_id IS NULL)::BIGINT FROM shipments
UNION ALL
SELECT 'shipments', 'order_id', 'not_null', count(*) FILTER (WHERE order_id IS NULL)::BIGINT FROM shipments
UNION ALL
SELECT 'shipments', 'lane_id', 'not_null', count(*) FILTER (WHERE lane_id IS NULL)::BIGINT FROM shipments
UNION ALL
SELECT 'shipments', 'promised_delivery_ts', 'not_null', count(*) FILTER (WHERE promised_delivery_ts IS NULL)::BIGINT FROM shipments
UNION ALL
SELECT 'shipments', 'actual_delivery_ts', 'not_null', count(*) FILTER (WHERE actual_delivery_ts IS NULL)::BIGINT FROM shipments
UNION ALL
SELECT 'shipments', 'shipping_cost', 'not_null', count(*) FILTER (WHERE shipping_cost IS NULL)::BIGINT FROM shipments
UNION ALL
SELECT 'shipments', 'late_penalty_cost', 'not_null', count(*) FILTER (WHERE late_penalty_cost IS NULL)::BIGINT FROM shipments
UNION ALL
SELECT 'shipments', 'on_time_flag', 'not_null', count(*) FILTER (WHERE on_time_flag IS NULL)::BIGINT FROM shipments
UNION ALL
SELECT 'shipments', 'shipment_id', 'max_length', count(*) FILTER (WHERE length(shipment_id) > 15)::BIGINT FROM shipments
UNION ALL
SELECT 'shipments', 'order_id', 'max_length', count(*) FILTER (WHERE length(order_id) > 15)::BIGINT FROM shipments
UNION ALL
SELECT 'shipments', 'carrier_id', 'max_length', count(*) FILTER (WHERE length(carrier_id) > 10)::BIGINT FROM shipments
UNION ALL
SELECT 'shipments', 'lane_id', 'max_length', count(*) FILTER (WHERE length(lane_id) > 10)::BIGINT FROM shipments
UNION ALL
SELECT 'stage_events', 'event_id', 'not_null', count(*) FILTER (WHERE event_id IS NULL)::BIGINT FROM stage_events
UNION ALL
SELECT 'stage_events', 'shipment_id', 'not_null', count(*) FILTER (WHERE shipment_id IS NULL)::BIGINT FROM stage_events
UNION ALL
SELECT 'stage_events', 'stage', 'not_null', count(*) FILTER (WHERE stage IS NULL)::BIGINT FROM stage_events
UNION ALL
SELECT 'stage_events', 'event_ts', 'not_null', count(*) FILTER (WHERE event_ts IS NULL)::BIGINT FROM stage_events
UNION ALL
SELECT 'stage_events', 'received_ts', 'not_null', count(*) FILTER (WHERE received_ts IS NULL)::BIGINT FROM stage_events
UNION ALL
SELECT 'stage_events', 'event_id', 'max_length', count(*) FILTER (WHERE length(event_id) > 20)::BIGINT FROM stage_events
UNION ALL
SELECT 'stage_events', 'shipment_id', 'max_length', count(*) FILTER (WHERE length(shipment_id) > 15)::BIGINT FROM stage_events
UNION ALL
SELECT 'stage_events', 'stage', 'max_length', count(*) FILTER (WHERE length(stage) > 20)::BIGINT FROM stage_events
