-- uses: daily_sales
SELECT 'daily' AS dataset, product_id, day, total_sold FROM daily_sales
UNION ALL
SELECT 'catalog', product_id, NULL, NULL FROM products
