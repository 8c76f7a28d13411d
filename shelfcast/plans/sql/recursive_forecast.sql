-- uses: latest_forecast
SELECT
    day,
    product_id,
    step,
    year(day)::INT AS year,
    month(day)::INT AS month,
    dayofyear(day)::INT AS day_of_year,
    (isodow(day) - 1)::INT AS day_of_week,
    (isodow(day) >= 6)::INT AS is_weekend,
    sale_probability,
    will_sell::INT AS sold
FROM latest_forecast
WHERE step <= 10
