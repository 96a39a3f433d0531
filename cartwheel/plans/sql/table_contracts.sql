-- Rule audit of shipments, inventory and support tickets.
SELECT table_name, column_name, rule, CAST(failures AS BIGINT) AS failures FROM (
SELECT 'shipments' AS table_name, 'shipment_id' AS column_name, 'unique' AS rule, COALESCE(SUM(n) FILTER (WHERE n > 1), 0) AS failures FROM (SELECT shipment_id, COUNT(*) AS n FROM shipments WHERE shipment_id IS NOT NULL GROUP BY 1)
UNION ALL
SELECT 'shipments' AS table_name, 'tracking_number' AS column_name, 'unique' AS rule, COALESCE(SUM(n) FILTER (WHERE n > 1), 0) AS failures FROM (SELECT tracking_number, COUNT(*) AS n FROM shipments WHERE tracking_number IS NOT NULL GROUP BY 1)
UNION ALL
SELECT 'inventory' AS table_name, 'inventory_id' AS column_name, 'unique' AS rule, COALESCE(SUM(n) FILTER (WHERE n > 1), 0) AS failures FROM (SELECT inventory_id, COUNT(*) AS n FROM inventory WHERE inventory_id IS NOT NULL GROUP BY 1)
UNION ALL
SELECT 'support_tickets' AS table_name, 'ticket_id' AS column_name, 'unique' AS rule, COALESCE(SUM(n) FILTER (WHERE n > 1), 0) AS failures FROM (SELECT ticket_id, COUNT(*) AS n FROM support_tickets WHERE ticket_id IS NOT NULL GROUP BY 1)
UNION ALL
SELECT 'shipments', 'shipment_id', 'not_null', COUNT(*) FILTER (WHERE shipment_id IS NULL) FROM shipments
UNION ALL
SELECT 'inventory', 'inventory_id', 'not_null', COUNT(*) FILTER (WHERE inventory_id IS NULL) FROM inventory
UNION ALL
SELECT 'support_tickets', 'ticket_id', 'not_null', COUNT(*) FILTER (WHERE ticket_id IS NULL) FROM support_tickets
UNION ALL
SELECT 'support_tickets', 'customer_id', 'not_null', COUNT(*) FILTER (WHERE customer_id IS NULL) FROM support_tickets
UNION ALL
SELECT 'shipments', 'order_id', 'references', COUNT(*) FROM shipments x WHERE x.order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shop_orders y WHERE y.order_id = x.order_id)
UNION ALL
SELECT 'support_tickets', 'order_id', 'references', COUNT(*) FROM support_tickets x WHERE x.order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shop_orders y WHERE y.order_id = x.order_id)
UNION ALL
SELECT 'inventory', 'product_id', 'references', COUNT(*) FROM inventory x WHERE x.product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM products y WHERE y.product_id = x.product_id)
UNION ALL
SELECT 'support_tickets', 'customer_id', 'references', COUNT(*) FROM support_tickets x WHERE x.customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shop_customers y WHERE y.customer_id = x.customer_id)
UNION ALL
SELECT 'shipments', 'tracking_number', 'max_length', COUNT(*) FILTER (WHERE length(tracking_number) > 20) FROM shipments
UNION ALL
SELECT 'shipments', 'status', 'max_length', COUNT(*) FILTER (WHERE length(status) > 50) FROM shipments
UNION ALL
SELECT 'shipments', 'location', 'max_length', COUNT(*) FILTER (WHERE length(location) > 100) FROM shipments
UNION ALL
SELECT 'inventory', 'warehouse', 'max_length', COUNT(*) FILTER (WHERE length(warehouse) > 100) FROM inventory
UNION ALL
SELECT 'support_tickets', 'ticket_category', 'max_length', COUNT(*) FILTER (WHERE length(ticket_category) > 100) FROM support_tickets
UNION ALL
SELECT 'support_tickets', 'status', 'max_length', COUNT(*) FILTER (WHERE length(status) > 50) FROM support_tickets
UNION ALL
SELECT 'support_tickets', 'priority', 'max_length', COUNT(*) FILTER (WHERE length(priority) > 50) FROM support_tickets
UNION ALL
SELECT 'shipments', 'status', 'accepted_values', COUNT(*) FILTER (WHERE status NOT IN ('delivered', 'in transit', 'out for delivery')) FROM shipments
UNION ALL
SELECT 'support_tickets', 'status', 'accepted_values', COUNT(*) FILTER (WHERE status NOT IN ('Open', 'Pending', 'Resolved', 'Closed')) FROM support_tickets
)
