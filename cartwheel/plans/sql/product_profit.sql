-- Sales after the order's discount, cost and profit per product, summed in millionths of a dollar.
WITH discounts AS (
    SELECT order_id, discount_pct AS d FROM shop_orders WHERE discount_pct IS NOT NULL
    QUALIFY ROW_NUMBER() OVER (PARTITION BY order_id ORDER BY ingestion_timestamp DESC, discount_pct DESC) = 1
),
costs AS (
    SELECT product_id, CAST(CAST(cost_usd AS DECIMAL(18,6)) * 1000000 AS HUGEINT) AS unit_cost FROM products WHERE cost_usd IS NOT NULL
    QUALIFY ROW_NUMBER() OVER (PARTITION BY product_id ORDER BY ingestion_timestamp DESC, cost_usd DESC) = 1
),
sold AS (
    SELECT product_id, CAST(SUM(quantity) AS BIGINT) AS units,
        SUM(quantity * CAST(ROUND(CAST(unit_price_usd AS DECIMAL(18,6)), 2) * 100 AS BIGINT) * (100 - COALESCE(d, 0))) * 100 AS net
    FROM (SELECT DISTINCT * FROM order_items) LEFT JOIN discounts USING (order_id)
    WHERE product_id IS NOT NULL AND quantity IS NOT NULL AND unit_price_usd IS NOT NULL
    GROUP BY 1
)
SELECT product_id, units, CAST(net AS DOUBLE) / CAST(1000000 AS DOUBLE) AS net_sales,
    CAST(units * unit_cost AS DOUBLE) / CAST(1000000 AS DOUBLE) AS cost,
    CAST(net - units * unit_cost AS DOUBLE) / CAST(1000000 AS DOUBLE) AS profit
FROM sold LEFT JOIN costs USING (product_id)
