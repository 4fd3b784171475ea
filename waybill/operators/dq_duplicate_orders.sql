-- T5 before deduplication.
SELECT order_id, count(*)::BIGINT AS copies, (count(*) - 1)::BIGINT AS surplus,
  count(DISTINCT order_ts)::BIGINT AS distinct_order_ts
FROM shop_orders GROUP BY order_id HAVING count(*) > 1
