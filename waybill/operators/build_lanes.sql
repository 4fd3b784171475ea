-- Every warehouse and region pair, numbered.
SELECT printf('LN-%03d', row_number() OVER (ORDER BY warehouse_id, dest_region)) AS lane_id,
  warehouse_id AS origin_warehouse_id, dest_region, same_region
FROM (
  SELECT w.warehouse_id, r.region AS dest_region, bool_or(w.region = r.region) AS same_region
  FROM (SELECT DISTINCT warehouse_id, region FROM warehouses) w
  CROSS JOIN (SELECT DISTINCT region FROM warehouses) r
  GROUP BY 1, 2) p
