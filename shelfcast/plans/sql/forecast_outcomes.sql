-- uses: latest_forecast, daily_panel_after_changes
WITH judged AS (
    SELECT *, row_number() OVER (PARTITION BY day ORDER BY place) AS place_among_listed
    FROM latest_forecast JOIN daily_panel_after_changes USING (day, product_id)
)
SELECT
    origin_day,
    step,
    day,
    count(*) FILTER (will_sell AND sold = 1) AS true_pos,
    count(*) FILTER (will_sell AND sold = 0) AS false_pos,
    count(*) FILTER (NOT will_sell AND sold = 1) AS false_neg,
    count(*) FILTER (NOT will_sell AND sold = 0) AS true_neg,
    (sum(sold) FILTER (place_among_listed <= 5))::INT AS top_5_hits
FROM judged
GROUP BY origin_day, step, day
