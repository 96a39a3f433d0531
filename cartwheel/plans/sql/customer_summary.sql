-- Per-customer order summary with revenue rank.
WITH clean_orders AS (
    SELECT DISTINCT order_id, COALESCE(customer_id, 0) AS customer_id,
        CASE WHEN regexp_matches(order_time, '^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d{1,6})?)?)?$') THEN TRY_CAST(order_time AS TIMESTAMP) END AS order_time,
        payment_method, discount_pct, subtotal_usd, total_usd, country, device, source, ingestion_timestamp
    FROM shop_orders
    WHERE order_id IS NOT NULL AND total_usd IS NOT NULL
),
per_customer AS (
    SELECT customer_id, COUNT(order_id) AS order_count, SUM(CAST(ROUND(CAST(total_usd AS DECIMAL(18,6)), 2) * 100 AS BIGINT)) AS c,
        MIN(order_time) AS first_order_time, MAX(order_time) AS last_order_time
    FROM clean_orders GROUP BY 1
)
SELECT customer_id, order_count, CAST(c AS DOUBLE) / CAST(100 AS DOUBLE) AS total_revenue, first_order_time, last_order_time,
    order_count > 1 AS is_repeat, CAST(RANK() OVER (ORDER BY c DESC NULLS LAST) AS INTEGER) AS revenue_rank
FROM per_customer
