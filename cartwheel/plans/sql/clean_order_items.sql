-- Cleaned order lines: distinct rows.
WITH clean_order_items AS (
    SELECT DISTINCT order_id, product_id, quantity, unit_price_usd, ingestion_timestamp FROM order_items
)
SELECT * FROM clean_order_items
