-- Age of the newest loaded row per source against 2025-07-02 02:00.
WITH newest AS (
SELECT 'shop_orders' AS source, MAX(ingestion_timestamp) AS max_loaded_at FROM shop_orders
UNION ALL
SELECT 'order_items' AS source, MAX(ingestion_timestamp) AS max_loaded_at FROM order_items
UNION ALL
SELECT 'products' AS source, MAX(ingestion_timestamp) AS max_loaded_at FROM products
UNION ALL
SELECT 'shop_customers' AS source, MAX(ingestion_timestamp) AS max_loaded_at FROM shop_customers
), aged AS (
    SELECT source, max_loaded_at, CAST(date_diff('microsecond', max_loaded_at, TIMESTAMP '2025-07-02 02:00:00') AS DOUBLE) / 3600000000.0 AS age_hours FROM newest
)
SELECT source, max_loaded_at, age_hours,
    CASE WHEN age_hours <= 24 THEN 'pass' WHEN age_hours <= 48 THEN 'warn' ELSE 'error' END AS status
FROM aged
