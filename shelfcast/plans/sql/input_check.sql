-- uses: sales_calendar, daily_sales, daily_panel
WITH counts AS (
    SELECT
        (SELECT count(*) FROM products) AS catalog_rows,
        (SELECT count(*) FROM daily_sales) AS daily_rows,
        (SELECT min(day) FROM sales_calendar) AS first_day,
        (SELECT max(day) FROM sales_calendar) AS last_day,
        count(*) AS panel_rows,
        count(*) FILTER (year(day) < 2024) AS train_rows,
        count(*) FILTER (year(day) = 2024) AS test_rows,
        count(*) FILTER (year(day) < 2024 AND sold = 1) AS train_sold
    FROM daily_panel
)
SELECT
    *,
    CASE
        WHEN catalog_rows = 0 OR daily_rows = 0 THEN 'no_data'
        WHEN train_rows = 0 OR test_rows = 0 THEN 'no_split'
        WHEN train_sold IN (0, train_rows) THEN 'one_class'
        ELSE 'ok'
    END AS verdict
FROM counts
