-- The 30 days after the calendar. They exist even if there is no product to forecast.
-- uses: sales_calendar, weekday_names
SELECT step, day, day_name
FROM (
    SELECT unnest(range(1, 31))::INT AS step, max(day) + unnest(range(1, 31))::INT AS day
    FROM sales_calendar
)
JOIN weekday_names ON iso_weekday = isodow(day)
