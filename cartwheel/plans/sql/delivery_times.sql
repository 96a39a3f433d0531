-- Days from placement to delivery per month of order: the least values that 50 % and 90 % don't exceed.
WITH clean_orders AS (
    SELECT DISTINCT order_id, COALESCE(customer_id, 0) AS customer_id,
        CASE WHEN regexp_matches(order_time, '^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d{1,6})?)?)?$') THEN TRY_CAST(order_time AS TIMESTAMP) END AS order_time,
        payment_method, discount_pct, subtotal_usd, total_usd, country, device, source, ingestion_timestamp
    FROM shop_orders
    WHERE order_id IS NOT NULL AND total_usd IS NOT NULL
),
placed AS (SELECT order_id, MIN(order_time) AS placed FROM clean_orders GROUP BY 1 HAVING MIN(order_time) IS NOT NULL),
parcels AS (
    SELECT order_id, CASE WHEN COUNT(*) = COUNT(delivery_date) THEN MAX(delivery_date) END AS arrived
    FROM shipments GROUP BY 1
),
shipped AS (
    SELECT CAST(date_trunc('month', placed) AS DATE) AS order_month,
        CAST(CAST(date_diff('microsecond', placed, arrived) AS DECIMAL(38,0)) AS DOUBLE) / 1000000 / 86400 AS days
    FROM placed JOIN parcels USING (order_id)
)
SELECT order_month, COUNT(*) AS shipped_orders, COUNT(days) AS delivered_orders,
    quantile_disc(days, 0.5) AS median_days, quantile_disc(days, 0.9) AS p90_days
FROM shipped GROUP BY 1
