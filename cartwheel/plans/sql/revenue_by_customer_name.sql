-- Revenue since 2025-01-01 per customer name.
WITH timed_orders AS (
    SELECT * REPLACE (CASE WHEN regexp_matches(order_time, '^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d{1,6})?)?)?$') THEN TRY_CAST(order_time AS TIMESTAMP) END AS order_time)
    FROM shop_orders
    WHERE CASE WHEN regexp_matches(order_time, '^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d{1,6})?)?)?$') THEN TRY_CAST(order_time AS TIMESTAMP) END IS NOT NULL
)
SELECT c.name, CAST(SUM(CAST(ROUND(CAST(o.total_usd AS DECIMAL(18,6)), 2) * 100 AS BIGINT)) AS DOUBLE) / CAST(100 AS DOUBLE) AS total_revenue
FROM timed_orders o JOIN shop_customers c ON o.customer_id = c.customer_id
WHERE o.order_time >= TIMESTAMP '2025-01-01 00:00:00'
GROUP BY c.name
