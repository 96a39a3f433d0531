-- Line revenue per category and the part that its ten best-selling products bring.
WITH per_product AS (
    SELECT upper(trim(p.category)) AS category, p.product_id,
        SUM(i.quantity * CAST(ROUND(CAST(i.unit_price_usd AS DECIMAL(18,6)), 2) * 100 AS BIGINT)) AS c
    FROM products p LEFT JOIN order_items i ON p.product_id = i.product_id
    GROUP BY ALL
),
placed AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY category ORDER BY c DESC NULLS LAST) AS place FROM per_product),
mix AS (SELECT category, SUM(c) AS total, SUM(c) FILTER (WHERE place <= 10) AS top10 FROM placed GROUP BY 1)
SELECT category, CAST(total AS DOUBLE) / CAST(100 AS DOUBLE) AS total_sales, CAST(top10 AS DOUBLE) / CAST(100 AS DOUBLE) AS top10_sales,
    CASE WHEN total <> 0 THEN CAST(sign(top10) * sign(total) * ((20000 * abs(top10) + abs(total)) // (2 * abs(total))) AS DOUBLE) / CAST(100 AS DOUBLE) END AS top10_share
FROM mix
