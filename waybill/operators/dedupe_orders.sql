-- Earliest version of each order; ties by the remaining columns, NULLs first.
SELECT order_id, order_ts, warehouse_id, dest_region, product_category, order_value, units
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY order_id
    ORDER BY order_ts NULLS FIRST, warehouse_id NULLS FIRST, dest_region NULLS FIRST,
             product_category NULLS FIRST, order_value NULLS FIRST, units NULLS FIRST) AS rn
  FROM shop_orders) d
WHERE rn = 1
