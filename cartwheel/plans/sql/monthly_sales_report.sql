-- Monthly revenue, previous month, growth and running total.
WITH timed_orders AS (
    SELECT * REPLACE (CASE WHEN regexp_matches(order_time, '^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d{1,6})?)?)?$') THEN TRY_CAST(order_time AS TIMESTAMP) END AS order_time)
    FROM shop_orders
    WHERE CASE WHEN regexp_matches(order_time, '^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d{1,6})?)?)?$') THEN TRY_CAST(order_time AS TIMESTAMP) END IS NOT NULL
),
monthly AS (
    SELECT CAST(year(order_time) AS INTEGER) AS sales_year, CAST(month(order_time) AS INTEGER) AS sales_month,
        SUM(CAST(ROUND(CAST(total_usd AS DECIMAL(18,6)), 2) * 100 AS BIGINT)) AS c
    FROM timed_orders
    GROUP BY 1, 2
),
with_prev AS (
    SELECT *, LAG(c) OVER (ORDER BY sales_year, sales_month) AS p,
        SUM(c) OVER (ORDER BY sales_year, sales_month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS r
    FROM monthly
)
SELECT sales_year, sales_month, CAST(c AS DOUBLE) / CAST(100 AS DOUBLE) AS total_sales, CAST(p AS DOUBLE) / CAST(100 AS DOUBLE) AS previous_month_sales,
    CASE WHEN CAST(p AS HUGEINT) <> 0 THEN CAST(sign((CAST(c - p AS HUGEINT) * 10000)) * sign(CAST(p AS HUGEINT)) * ((2 * abs((CAST(c - p AS HUGEINT) * 10000)) + abs(CAST(p AS HUGEINT))) // (2 * abs(CAST(p AS HUGEINT)))) AS DOUBLE) / CAST(100 AS DOUBLE) END AS sales_growth_percentage, CAST(r AS DOUBLE) / CAST(100 AS DOUBLE) AS running_total_sales_month
FROM with_prev
