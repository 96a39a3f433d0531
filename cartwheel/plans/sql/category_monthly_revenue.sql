-- Line revenue per category and calendar month.
WITH timed_orders AS (
    SELECT * REPLACE (CASE WHEN regexp_matches(order_time, '^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d{1,6})?)?)?$') THEN TRY_CAST(order_time AS TIMESTAMP) END AS order_time)
    FROM shop_orders
    WHERE CASE WHEN regexp_matches(order_time, '^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d{1,6})?)?)?$') THEN TRY_CAST(order_time AS TIMESTAMP) END IS NOT NULL
),
lines AS (
    SELECT order_id, product_id, quantity, quantity * CAST(ROUND(CAST(unit_price_usd AS DECIMAL(18,6)), 2) * 100 AS BIGINT) AS line_cents FROM order_items
),
staged_products AS (
    SELECT product_id, upper(trim(category)) AS category, trim(name) AS product_name FROM products
)
SELECT CAST(year(o.order_time) AS INTEGER) AS sales_year, CAST(month(o.order_time) AS INTEGER) AS sales_month,
    p.category, CAST(SUM(l.line_cents) AS DOUBLE) / CAST(100 AS DOUBLE) AS total_sales
FROM lines l JOIN timed_orders o ON l.order_id = o.order_id JOIN staged_products p ON l.product_id = p.product_id
GROUP BY 1, 2, 3
HAVING SUM(l.line_cents) IS NOT NULL
