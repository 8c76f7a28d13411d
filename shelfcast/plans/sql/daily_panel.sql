-- uses: sales_calendar, daily_sales
WITH grid AS (
    SELECT product_id, unnest((SELECT list(day) FROM sales_calendar)) AS day FROM products
)
SELECT
    day,
    product_id,
    coalesce(sales.total_sold, 0) AS total_sold,
    (coalesce(sales.total_sold, 0) > 0)::INT AS sold
FROM grid LEFT JOIN daily_sales AS sales USING (product_id, day)
