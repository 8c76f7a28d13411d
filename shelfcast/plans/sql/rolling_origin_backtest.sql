-- uses: sales_calendar, daily_panel, forecasts_by_origin
SELECT
    origin_day,
    step,
    day,
    count(*) FILTER (will_sell AND sold = 1) AS true_pos,
    count(*) FILTER (will_sell AND sold = 0) AS false_pos,
    count(*) FILTER (NOT will_sell AND sold = 1) AS false_neg,
    count(*) FILTER (NOT will_sell AND sold = 0) AS true_neg,
    (sum(sold) FILTER (place <= 5))::INT AS top_5_hits
FROM forecasts_by_origin JOIN daily_panel USING (day, product_id)
WHERE step <= 10
    AND year(origin_day) = 2024 AND origin_day = last_day(origin_day)
    AND origin_day IN (SELECT day FROM sales_calendar)
GROUP BY origin_day, step, day
