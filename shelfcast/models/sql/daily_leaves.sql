-- The leaves that a day's calendar features admit, for the days that are scored or forecast.
-- uses: sales_calendar, tree_leaves
WITH days AS (
    SELECT unnest(generate_series(min(day) - 14, max(day) + 30, INTERVAL 1 DAY))::DATE AS day
    FROM sales_calendar
)
SELECT day, model_name, sale_share, low_1, high_1, low_7, high_7, low_8, high_8, low_9, high_9
FROM days JOIN tree_leaves
    ON year(day) > low_2 AND year(day) <= high_2
    AND month(day) > low_3 AND month(day) <= high_3
    AND dayofyear(day) > low_4 AND dayofyear(day) <= high_4
    AND isodow(day) - 1 > low_5 AND isodow(day) - 1 <= high_5
    AND (isodow(day) >= 6)::INT > low_6 AND (isodow(day) >= 6)::INT <= high_6
