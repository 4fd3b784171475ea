-- uses: dedupe_orders
-- The load gate's constraint report, orders deduplicated first.
SELECT 'warehouses' AS table_name, 'warehouse_id' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE warehouse_id IS NULL)::BIGINT AS bad_rows FROM warehouses
UNION ALL
SELECT 'warehouses' AS table_name, 'warehouse_name' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE warehouse_name IS NULL)::BIGINT AS bad_rows FROM warehouses
UNION ALL
SELECT 'warehouses' AS table_name, 'region' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE region IS NULL)::BIGINT AS bad_rows FROM warehouses
UNION ALL
SELECT 'warehouses' AS table_name, 'state' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE state IS NULL)::BIGINT AS bad_rows FROM warehouses
UNION ALL
SELECT 'warehouses' AS table_name, 'warehouse_id' AS column_name, 'max_length' AS rule, count(*) FILTER (WHERE length(warehouse_id) > 10)::BIGINT AS bad_rows FROM warehouses
UNION ALL
SELECT 'warehouses' AS table_name, 'warehouse_name' AS column_name, 'max_length' AS rule, count(*) FILTER (WHERE length(warehouse_name) > 50)::BIGINT AS bad_rows FROM warehouses
UNION ALL
SELECT 'warehouses' AS table_name, 'region' AS column_name, 'max_length' AS rule, count(*) FILTER (WHERE length(region) > 20)::BIGINT AS bad_rows FROM warehouses
UNION ALL
SELECT 'warehouses' AS table_name, 'state' AS column_name, 'max_length' AS rule, count(*) FILTER (WHERE length(state) > 2)::BIGINT AS bad_rows FROM warehouses
UNION ALL
SELECT 'warehouses' AS table_name, 'warehouse_id' AS column_name, 'primary_key' AS rule, (count(warehouse_id) - count(DISTINCT warehouse_id))::BIGINT AS bad_rows FROM warehouses
UNION ALL
SELECT 'carriers' AS table_name, 'carrier_id' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE carrier_id IS NULL)::BIGINT AS bad_rows FROM carriers
UNION ALL
SELECT 'carriers' AS table_name, 'carrier_name' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE carrier_name IS NULL)::BIGINT AS bad_rows FROM carriers
UNION ALL
SELECT 'carriers' AS table_name, 'service_level' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE service_level IS NULL)::BIGINT AS bad_rows FROM carriers
UNION ALL
SELECT 'carriers' AS table_name, 'sla_days' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE sla_days IS NULL)::BIGINT AS bad_rows FROM carriers
UNION ALL
SELECT 'carriers' AS table_name, 'base_cost' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE base_cost IS NULL)::BIGINT AS bad_rows FROM carriers
UNION ALL
SELECT 'carriers' AS table_name, 'carrier_id' AS column_name, 'max_length' AS rule, count(*) FILTER (WHERE length(carrier_id) > 10)::BIGINT AS bad_rows FROM carriers
UNION ALL
SELECT 'carriers' AS table_name, 'carrier_name' AS column_name, 'max_length' AS rule, count(*) FILTER (WHERE length(carrier_name) > 50)::BIGINT AS bad_rows FROM carriers
UNION ALL
SELECT 'carriers' AS table_name, 'service_level' AS column_name, 'max_length' AS rule, count(*) FILTER (WHERE length(service_level) > 20)::BIGINT AS bad_rows FROM carriers
UNION ALL
SELECT 'carriers' AS table_name, 'carrier_id' AS column_name, 'primary_key' AS rule, (count(carrier_id) - count(DISTINCT carrier_id))::BIGINT AS bad_rows FROM carriers
UNION ALL
SELECT 'lanes' AS table_name, 'lane_id' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE lane_id IS NULL)::BIGINT AS bad_rows FROM lanes
UNION ALL
SELECT 'lanes' AS table_name, 'origin_warehouse_id' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE origin_warehouse_id IS NULL)::BIGINT AS bad_rows FROM lanes
UNION ALL
SELECT 'lanes' AS table_name, 'dest_region' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE dest_region IS NULL)::BIGINT AS bad_rows FROM lanes
UNION ALL
SELECT 'lanes' AS table_name, 'baseline_transit_days' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE baseline_transit_days IS NULL)::BIGINT AS bad_rows FROM lanes
UNION ALL
SELECT 'lanes' AS table_name, 'lane_id' AS column_name, 'max_length' AS rule, count(*) FILTER (WHERE length(lane_id) > 10)::BIGINT AS bad_rows FROM lanes
UNION ALL
SELECT 'lanes' AS table_name, 'origin_warehouse_id' AS column_name, 'max_length' AS rule, count(*) FILTER (WHERE length(origin_warehouse_id) > 10)::BIGINT AS bad_rows FROM lanes
UNION ALL
SELECT 'lanes' AS table_name, 'dest_region' AS column_name, 'max_length' AS rule, count(*) FILTER (WHERE length(dest_region) > 20)::BIGINT AS bad_rows FROM lanes
UNION ALL
SELECT 'lanes' AS table_name, 'lane_id' AS column_name, 'primary_key' AS rule, (count(lane_id) - count(DISTINCT lane_id))::BIGINT AS bad_rows FROM lanes
UNION ALL
SELECT 'shop_orders' AS table_name, 'order_id' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE order_id IS NULL)::BIGINT AS bad_rows FROM dedupe_orders
UNION ALL
SELECT 'shop_orders' AS table_name, 'order_ts' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE order_ts IS NULL)::BIGINT AS bad_rows FROM dedupe_orders
UNION ALL
SELECT 'shop_orders' AS table_name, 'warehouse_id' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE warehouse_id IS NULL)::BIGINT AS bad_rows FROM dedupe_orders
UNION ALL
SELECT 'shop_orders' AS table_name, 'dest_region' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE dest_region IS NULL)::BIGINT AS bad_rows FROM dedupe_orders
UNION ALL
SELECT 'shop_orders' AS table_name, 'product_category' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE product_category IS NULL)::BIGINT AS bad_rows FROM dedupe_orders
UNION ALL
SELECT 'shop_orders' AS table_name, 'order_value' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE order_value IS NULL)::BIGINT AS bad_rows FROM dedupe_orders
UNION ALL
SELECT 'shop_orders' AS table_name, 'units' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE units IS NULL)::BIGINT AS bad_rows FROM dedupe_orders
UNION ALL
SELECT 'shop_orders' AS table_name, 'order_id' AS column_name, 'max_length' AS rule, count(*) FILTER (WHERE length(order_id) > 15)::BIGINT AS bad_rows FROM dedupe_orders
UNION ALL
SELECT 'shop_orders' AS table_name, 'warehouse_id' AS column_name, 'max_length' AS rule, count(*) FILTER (WHERE length(warehouse_id) > 10)::BIGINT AS bad_rows FROM dedupe_orders
UNION ALL
SELECT 'shop_orders' AS table_name, 'dest_region' AS column_name, 'max_length' AS rule, count(*) FILTER (WHERE length(dest_region) > 20)::BIGINT AS bad_rows FROM dedupe_orders
UNION ALL
SELECT 'shop_orders' AS table_name, 'product_category' AS column_name, 'max_length' AS rule, count(*) FILTER (WHERE length(product_category) > 30)::BIGINT AS bad_rows FROM dedupe_orders
UNION ALL
SELECT 'shop_orders' AS table_name, 'order_id' AS column_name, 'primary_key' AS rule, (count(order_id) - count(DISTINCT order_id))::BIGINT AS bad_rows FROM dedupe_orders
UNION ALL
SELECT 'shipments' AS table_name, 'shipment_id' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE shipment_id IS NULL)::BIGINT AS bad_rows FROM shipments
UNION ALL
SELECT 'shipments' AS table_name, 'order_id' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE order_id IS NULL)::BIGINT AS bad_rows FROM shipments
UNION ALL
SELECT 'shipments' AS table_name, 'lane_id' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE lane_id IS NULL)::BIGINT AS bad_rows FROM shipments
UNION ALL
SELECT 'shipments' AS table_name, 'promised_delivery_ts' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE promised_delivery_ts IS NULL)::BIGINT AS bad_rows FROM shipments
UNION ALL
SELECT 'shipments' AS table_name, 'actual_delivery_ts' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE actual_delivery_ts IS NULL)::BIGINT AS bad_rows FROM shipments
UNION ALL
SELECT 'shipments' AS table_name, 'shipping_cost' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE shipping_cost IS NULL)::BIGINT AS bad_rows FROM shipments
UNION ALL
SELECT 'shipments' AS table_name, 'late_penalty_cost' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE late_penalty_cost IS NULL)::BIGINT AS bad_rows FROM shipments
UNION ALL
SELECT 'shipments' AS table_name, 'on_time_flag' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE on_time_flag IS NULL)::BIGINT AS bad_rows FROM shipments
UNION ALL
SELECT 'shipments' AS table_name, 'shipment_id' AS column_name, 'max_length' AS rule, count(*) FILTER (WHERE length(shipment_id) > 15)::BIGINT AS bad_rows FROM shipments
UNION ALL
SELECT 'shipments' AS table_name, 'order_id' AS column_name, 'max_length' AS rule, count(*) FILTER (WHERE length(order_id) > 15)::BIGINT AS bad_rows FROM shipments
UNION ALL
SELECT 'shipments' AS table_name, 'carrier_id' AS column_name, 'max_length' AS rule, count(*) FILTER (WHERE length(carrier_id) > 10)::BIGINT AS bad_rows FROM shipments
UNION ALL
SELECT 'shipments' AS table_name, 'lane_id' AS column_name, 'max_length' AS rule, count(*) FILTER (WHERE length(lane_id) > 10)::BIGINT AS bad_rows FROM shipments
UNION ALL
SELECT 'shipments' AS table_name, 'shipment_id' AS column_name, 'primary_key' AS rule, (count(shipment_id) - count(DISTINCT shipment_id))::BIGINT AS bad_rows FROM shipments
UNION ALL
SELECT 'stage_events' AS table_name, 'event_id' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE event_id IS NULL)::BIGINT AS bad_rows FROM stage_events
UNION ALL
SELECT 'stage_events' AS table_name, 'shipment_id' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE shipment_id IS NULL)::BIGINT AS bad_rows FROM stage_events
UNION ALL
SELECT 'stage_events' AS table_name, 'stage' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE stage IS NULL)::BIGINT AS bad_rows FROM stage_events
UNION ALL
SELECT 'stage_events' AS table_name, 'event_ts' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE event_ts IS NULL)::BIGINT AS bad_rows FROM stage_events
UNION ALL
SELECT 'stage_events' AS table_name, 'received_ts' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE received_ts IS NULL)::BIGINT AS bad_rows FROM stage_events
UNION ALL
SELECT 'stage_events' AS table_name, 'event_id' AS column_name, 'max_length' AS rule, count(*) FILTER (WHERE length(event_id) > 20)::BIGINT AS bad_rows FROM stage_events
UNION ALL
SELECT 'stage_events' AS table_name, 'shipment_id' AS column_name, 'max_length' AS rule, count(*) FILTER (WHERE length(shipment_id) > 15)::BIGINT AS bad_rows FROM stage_events
UNION ALL
SELECT 'stage_events' AS table_name, 'stage' AS column_name, 'max_length' AS rule, count(*) FILTER (WHERE length(stage) > 20)::BIGINT AS bad_rows FROM stage_events
UNION ALL
SELECT 'stage_events' AS table_name, 'event_id' AS column_name, 'primary_key' AS rule, (count(event_id) - count(DISTINCT event_id))::BIGINT AS bad_rows FROM stage_events
UNION ALL
SELECT 'lanes' AS table_name, 'origin_warehouse_id' AS column_name, 'foreign_key' AS rule, count(*)::BIGINT AS bad_rows FROM lanes c WHERE c.origin_warehouse_id IS NOT NULL AND c.origin_warehouse_id NOT IN (SELECT warehouse_id FROM warehouses WHERE warehouse_id IS NOT NULL)
UNION ALL
SELECT 'shop_orders' AS table_name, 'warehouse_id' AS column_name, 'foreign_key' AS rule, count(*)::BIGINT AS bad_rows FROM dedupe_orders c WHERE c.warehouse_id IS NOT NULL AND c.warehouse_id NOT IN (SELECT warehouse_id FROM warehouses WHERE warehouse_id IS NOT NULL)
UNION ALL
SELECT 'shipments' AS table_name, 'order_id' AS column_name, 'foreign_key' AS rule, count(*)::BIGINT AS bad_rows FROM shipments c WHERE c.order_id IS NOT NULL AND c.order_id NOT IN (SELECT order_id FROM dedupe_orders WHERE order_id IS NOT NULL)
UNION ALL
SELECT 'shipments' AS table_name, 'carrier_id' AS column_name, 'foreign_key' AS rule, count(*)::BIGINT AS bad_rows FROM shipments c WHERE c.carrier_id IS NOT NULL AND c.carrier_id NOT IN (SELECT carrier_id FROM carriers WHERE carrier_id IS NOT NULL)
UNION ALL
SELECT 'shipments' AS table_name, 'lane_id' AS column_name, 'foreign_key' AS rule, count(*)::BIGINT AS bad_rows FROM shipments c WHERE c.lane_id IS NOT NULL AND c.lane_id NOT IN (SELECT lane_id FROM lanes WHERE lane_id IS NOT NULL)
