-- Daily revenue and its mean over seven rows.
WITH timed_orders AS (
    SELECT * REPLACE (CASE WHEN regexp_matches(order_time, '^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d{1,6})?)?)?$') THEN TRY_CAST(order_time AS TIMESTAMP) END AS order_time)
    FROM shop_orders
    WHERE CASE WHEN regexp_matches(order_time, '^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d{1,6})?)?)?$') THEN TRY_CAST(order_time AS TIMESTAMP) END IS NOT NULL
),
daily AS (
    SELECT CAST(order_time AS DATE) AS sales_date, SUM(CAST(ROUND(CAST(total_usd AS DECIMAL(18,6)), 2) * 100 AS BIGINT)) AS c
    FROM timed_orders
    GROUP BY 1
)
SELECT sales_date, CAST(c AS DOUBLE) / CAST(100 AS DOUBLE) AS daily_revenue,
    CAST(SUM(c) OVER w AS DOUBLE) / COUNT(c) OVER w / CAST(100 AS DOUBLE) AS rolling_7day_avg
FROM daily
WINDOW w AS (ORDER BY sales_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
