-- Share of each month's new customers who order again in later months.
WITH clean_orders AS (
    SELECT DISTINCT order_id, COALESCE(customer_id, 0) AS customer_id,
        CASE WHEN regexp_matches(order_time, '^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d{1,6})?)?)?$') THEN TRY_CAST(order_time AS TIMESTAMP) END AS order_time,
        payment_method, discount_pct, subtotal_usd, total_usd, country, device, source, ingestion_timestamp
    FROM shop_orders
    WHERE order_id IS NOT NULL AND total_usd IS NOT NULL
),
months AS (
    SELECT DISTINCT customer_id, CAST(date_trunc('month', order_time) AS DATE) AS m FROM clean_orders WHERE order_time IS NOT NULL
),
cohorts AS (SELECT customer_id, MIN(m) AS cohort_month FROM months GROUP BY 1),
sizes AS (SELECT cohort_month, COUNT(*) AS cohort_size FROM cohorts GROUP BY 1)
SELECT cohort_month, date_diff('month', cohort_month, m) AS months_since, cohort_size, COUNT(*) AS active_customers,
    CAST(100 AS DOUBLE) * COUNT(*) / cohort_size AS retention
FROM months JOIN cohorts USING (customer_id) JOIN sizes USING (cohort_month)
GROUP BY cohort_month, m, cohort_size
