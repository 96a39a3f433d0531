-- Units, line revenue, page views and ever-sold flag per product.
WITH clean_products AS (
    SELECT DISTINCT product_id, name, COALESCE(category, 'Unknown') AS category, price_usd, cost_usd, ingestion_timestamp
    FROM products
    WHERE name IS NOT NULL
),
clean_order_items AS (
    SELECT DISTINCT order_id, product_id, quantity, unit_price_usd, ingestion_timestamp FROM order_items
),
clean_events AS (
    SELECT DISTINCT event_id, session_id, CASE WHEN regexp_matches(timestamp, '^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d{1,6})?)?)?$') THEN TRY_CAST(timestamp AS TIMESTAMP) END AS timestamp, event_type,
        COALESCE(product_id, 0) AS product_id
    FROM web_events
    WHERE event_type IS NOT NULL
),
ids AS (
    SELECT DISTINCT product_id FROM clean_products WHERE product_id IS NOT NULL
), sales AS (
    SELECT product_id, SUM(quantity) AS units, SUM(quantity * CAST(ROUND(CAST(unit_price_usd AS DECIMAL(18,6)), 2) * 100 AS BIGINT)) AS c, COUNT(*) AS n
    FROM clean_order_items GROUP BY 1
), views AS (
    SELECT product_id, COUNT(*) AS v FROM clean_events WHERE event_type = 'page_view' GROUP BY 1
)
SELECT ids.product_id, CAST(COALESCE(units, 0) AS BIGINT) AS units_sold, CAST(COALESCE(c, 0) AS DOUBLE) / CAST(100 AS DOUBLE) AS line_revenue,
    CAST(COALESCE(v, 0) AS BIGINT) AS page_views, COALESCE(n > 0, false) AS ever_ordered
FROM ids LEFT JOIN sales ON ids.product_id = sales.product_id LEFT JOIN views ON ids.product_id = views.product_id
