-- Ten customers with the highest revenue, ties by id.
WITH customer_revenue AS (
    SELECT customer_id, SUM(CAST(ROUND(CAST(total_usd AS DECIMAL(18,6)), 2) * 100 AS BIGINT)) AS c FROM shop_orders GROUP BY 1
)
SELECT customer_id, CAST(c AS DOUBLE) / CAST(100 AS DOUBLE) AS total_revenue FROM customer_revenue
ORDER BY c DESC NULLS LAST, customer_id ASC NULLS LAST LIMIT 10
