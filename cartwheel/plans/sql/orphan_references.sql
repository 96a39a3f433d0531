-- Orphaned child rows per foreign key.
SELECT 'shop_orders.customer_id' AS child, 'shop_customers.customer_id' AS parent, COUNT(*) AS orphans FROM shop_orders x
WHERE x.customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shop_customers y WHERE y.customer_id = x.customer_id)
UNION ALL
SELECT 'order_items.order_id' AS child, 'shop_orders.order_id' AS parent, COUNT(*) AS orphans FROM order_items x
WHERE x.order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shop_orders y WHERE y.order_id = x.order_id)
UNION ALL
SELECT 'order_items.product_id' AS child, 'products.product_id' AS parent, COUNT(*) AS orphans FROM order_items x
WHERE x.product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM products y WHERE y.product_id = x.product_id)
UNION ALL
SELECT 'shipments.order_id' AS child, 'shop_orders.order_id' AS parent, COUNT(*) AS orphans FROM shipments x
WHERE x.order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shop_orders y WHERE y.order_id = x.order_id)
UNION ALL
SELECT 'inventory.product_id' AS child, 'products.product_id' AS parent, COUNT(*) AS orphans FROM inventory x
WHERE x.product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM products y WHERE y.product_id = x.product_id)
UNION ALL
SELECT 'support_tickets.customer_id' AS child, 'shop_customers.customer_id' AS parent, COUNT(*) AS orphans FROM support_tickets x
WHERE x.customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shop_customers y WHERE y.customer_id = x.customer_id)
UNION ALL
SELECT 'support_tickets.order_id' AS child, 'shop_orders.order_id' AS parent, COUNT(*) AS orphans FROM support_tickets x
WHERE x.order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shop_orders y WHERE y.order_id = x.order_id)
