-- uses: sales_calendar, weekday_names, dated_lines, daily_panel
SELECT
    day,
    year(day)::INT AS year,
    month(day)::INT AS month,
    dayofyear(day)::INT AS day_of_year,
    (isodow(day) - 1)::INT AS day_of_week,
    (isodow(day) >= 6)::INT AS is_weekend,
    day_name,
    (SELECT count(*) FROM dated_lines AS line WHERE line.day = days.day) AS line_count,
    (SELECT count(*) FROM daily_panel AS panel WHERE panel.day = days.day AND sold = 1)
        AS sold_products
FROM sales_calendar AS days JOIN weekday_names ON iso_weekday = isodow(day)
