-- Revenue and order count per normalised country.
WITH clean_orders AS (
    SELECT DISTINCT order_id, COALESCE(customer_id, 0) AS customer_id,
        CASE WHEN regexp_matches(order_time, '^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d{1,6})?)?)?$') THEN TRY_CAST(order_time AS TIMESTAMP) END AS order_time,
        payment_method, discount_pct, subtotal_usd, total_usd, country, device, source, ingestion_timestamp
    FROM shop_orders
    WHERE order_id IS NOT NULL AND total_usd IS NOT NULL
)
SELECT upper(regexp_replace(country, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS country, COUNT(order_id) AS order_count,
    CAST(SUM(CAST(ROUND(CAST(total_usd AS DECIMAL(18,6)), 2) * 100 AS BIGINT)) AS DOUBLE) / CAST(100 AS DOUBLE) AS total_revenue
FROM clean_orders GROUP BY 1
