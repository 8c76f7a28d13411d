-- uses: daily_panel
SELECT
    *,
    year(day)::INT AS year,
    month(day)::INT AS month,
    dayofyear(day)::INT AS day_of_year,
    (isodow(day) - 1)::INT AS day_of_week,
    (isodow(day) >= 6)::INT AS is_weekend,
    lag(sold, 1, 0) OVER in_order AS sold_lag_1,
    coalesce(sum(sold) OVER (in_order ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING), 0)::BIGINT
        AS sold_last_7,
    coalesce(sum(sold) OVER (in_order ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING), 0)::BIGINT
        AS sold_last_30
FROM daily_panel
WINDOW in_order AS (PARTITION BY product_id ORDER BY day)
