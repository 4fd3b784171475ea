-- uses: dedupe_orders
-- Streaming order dedupe ends with exactly the deduplicated orders.
SELECT * FROM dedupe_orders
