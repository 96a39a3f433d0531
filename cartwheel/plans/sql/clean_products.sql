-- Cleaned products: named rows only, category filled, distinct rows.
WITH clean_products AS (
    SELECT DISTINCT product_id, name, COALESCE(category, 'Unknown') AS category, price_usd, cost_usd, ingestion_timestamp
    FROM products
    WHERE name IS NOT NULL
)
SELECT * FROM clean_products
