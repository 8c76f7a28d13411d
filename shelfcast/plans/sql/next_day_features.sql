-- uses: recent_history
WITH lags AS (
    SELECT
        product_id,
        max(day) + 1 AS day,
        (sum(sold) FILTER (days_back < 1))::INT AS sold_lag_1,
        (sum(sold) FILTER (days_back < 7))::BIGINT AS sold_last_7,
        (sum(sold) FILTER (days_back < 30))::BIGINT AS sold_last_30
    FROM recent_history
    GROUP BY product_id
)
SELECT
    product_id,
    day,
    year(day)::INT AS year,
    month(day)::INT AS month,
    dayofyear(day)::INT AS day_of_year,
    (isodow(day) - 1)::INT AS day_of_week,
    (isodow(day) >= 6)::INT AS is_weekend,
    sold_lag_1,
    sold_last_7,
    sold_last_30
FROM lags
