-- Null count of every column of raw orders and customers.
SELECT 'shop_orders' AS table_name, 'order_id' AS column_name, COUNT(*) FILTER (WHERE order_id IS NULL) AS null_count FROM shop_orders
UNION ALL
SELECT 'shop_orders' AS table_name, 'customer_id' AS column_name, COUNT(*) FILTER (WHERE customer_id IS NULL) AS null_count FROM shop_orders
UNION ALL
SELECT 'shop_orders' AS table_name, 'order_time' AS column_name, COUNT(*) FILTER (WHERE order_time IS NULL) AS null_count FROM shop_orders
UNION ALL
SELECT 'shop_orders' AS table_name, 'payment_method' AS column_name, COUNT(*) FILTER (WHERE payment_method IS NULL) AS null_count FROM shop_orders
UNION ALL
SELECT 'shop_orders' AS table_name, 'discount_pct' AS column_name, COUNT(*) FILTER (WHERE discount_pct IS NULL) AS null_count FROM shop_orders
UNION ALL
SELECT 'shop_orders' AS table_name, 'subtotal_usd' AS column_name, COUNT(*) FILTER (WHERE subtotal_usd IS NULL) AS null_count FROM shop_orders
UNION ALL
SELECT 'shop_orders' AS table_name, 'total_usd' AS column_name, COUNT(*) FILTER (WHERE total_usd IS NULL) AS null_count FROM shop_orders
UNION ALL
SELECT 'shop_orders' AS table_name, 'country' AS column_name, COUNT(*) FILTER (WHERE country IS NULL) AS null_count FROM shop_orders
UNION ALL
SELECT 'shop_orders' AS table_name, 'device' AS column_name, COUNT(*) FILTER (WHERE device IS NULL) AS null_count FROM shop_orders
UNION ALL
SELECT 'shop_orders' AS table_name, 'source' AS column_name, COUNT(*) FILTER (WHERE source IS NULL) AS null_count FROM shop_orders
UNION ALL
SELECT 'shop_orders' AS table_name, 'ingestion_timestamp' AS column_name, COUNT(*) FILTER (WHERE ingestion_timestamp IS NULL) AS null_count FROM shop_orders
UNION ALL
SELECT 'shop_customers' AS table_name, 'customer_id' AS column_name, COUNT(*) FILTER (WHERE customer_id IS NULL) AS null_count FROM shop_customers
UNION ALL
SELECT 'shop_customers' AS table_name, 'name' AS column_name, COUNT(*) FILTER (WHERE name IS NULL) AS null_count FROM shop_customers
UNION ALL
SELECT 'shop_customers' AS table_name, 'email' AS column_name, COUNT(*) FILTER (WHERE email IS NULL) AS null_count FROM shop_customers
UNION ALL
SELECT 'shop_customers' AS table_name, 'country' AS column_name, COUNT(*) FILTER (WHERE country IS NULL) AS null_count FROM shop_customers
UNION ALL
SELECT 'shop_customers' AS table_name, 'age' AS column_name, COUNT(*) FILTER (WHERE age IS NULL) AS null_count FROM shop_customers
UNION ALL
SELECT 'shop_customers' AS table_name, 'signup_date' AS column_name, COUNT(*) FILTER (WHERE signup_date IS NULL) AS null_count FROM shop_customers
UNION ALL
SELECT 'shop_customers' AS table_name, 'marketing_opt_in' AS column_name, COUNT(*) FILTER (WHERE marketing_opt_in IS NULL) AS null_count FROM shop_customers
UNION ALL
SELECT 'shop_customers' AS table_name, 'ingestion_timestamp' AS column_name, COUNT(*) FILTER (WHERE ingestion_timestamp IS NULL) AS null_count FROM shop_customers
