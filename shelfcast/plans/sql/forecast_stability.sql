-- uses: forecasts_by_origin
SELECT
    day,
    count(*) FILTER (newer.will_sell AND NOT older.will_sell) AS became_sale,
    count(*) FILTER (older.will_sell AND NOT newer.will_sell) AS became_no_sale,
    avg(abs(newer.sale_probability - older.sale_probability)) AS mean_change,
    max(abs(newer.sale_probability - older.sale_probability)) AS max_change,
    (count(*) FILTER (older.place <= 5 AND newer.place <= 5))::INT AS top_5_kept
FROM forecasts_by_origin AS older JOIN forecasts_by_origin AS newer USING (day, product_id)
WHERE older.days_back = 1 AND newer.days_back = 0
GROUP BY day
