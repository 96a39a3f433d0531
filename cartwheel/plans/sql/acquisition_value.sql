-- Customers by the source of their first order, and the revenue of all their orders.
WITH clean_orders AS (
    SELECT DISTINCT order_id, COALESCE(customer_id, 0) AS customer_id,
        CASE WHEN regexp_matches(order_time, '^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d{1,6})?)?)?$') THEN TRY_CAST(order_time AS TIMESTAMP) END AS order_time,
        payment_method, discount_pct, subtotal_usd, total_usd, country, device, source, ingestion_timestamp
    FROM shop_orders
    WHERE order_id IS NOT NULL AND total_usd IS NOT NULL
),
ranked AS (
    SELECT customer_id, source, ROW_NUMBER() OVER (
        PARTITION BY customer_id ORDER BY order_time NULLS LAST, order_id, ingestion_timestamp, source NULLS LAST
    ) AS place FROM clean_orders
),
revenue AS (
    SELECT customer_id, SUM(CAST(ROUND(CAST(total_usd AS DECIMAL(18,6)), 2) * 100 AS BIGINT)) AS cents FROM clean_orders GROUP BY 1
)
SELECT source, COUNT(*) AS customers, CAST(SUM(cents) AS DOUBLE) / CAST(100 AS DOUBLE) AS total_revenue,
    CAST(SUM(cents) AS DOUBLE) / CAST(100 AS DOUBLE) / COUNT(*) AS revenue_per_customer
FROM ranked JOIN revenue USING (customer_id) WHERE place = 1 GROUP BY 1
