-- Longest run of consecutive months with orders per customer.
WITH clean_orders AS (
    SELECT DISTINCT order_id, COALESCE(customer_id, 0) AS customer_id,
        CASE WHEN regexp_matches(order_time, '^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d{1,6})?)?)?$') THEN TRY_CAST(order_time AS TIMESTAMP) END AS order_time,
        payment_method, discount_pct, subtotal_usd, total_usd, country, device, source, ingestion_timestamp
    FROM shop_orders
    WHERE order_id IS NOT NULL AND total_usd IS NOT NULL
),
months AS (
    SELECT DISTINCT customer_id, date_trunc('month', order_time)::DATE AS m
    FROM clean_orders WHERE order_time IS NOT NULL
), islands AS (
    SELECT customer_id, m,
        year(m) * 12 + month(m) - ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY m) AS g
    FROM months
), runs AS (
    SELECT customer_id, COUNT(*) AS len, MIN(m) AS start FROM islands GROUP BY customer_id, g
), ranked AS (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY len DESC, start ASC) AS r FROM runs
)
SELECT customer_id, CAST(len AS INTEGER) AS longest_streak_months, start AS streak_start
FROM ranked WHERE r = 1
