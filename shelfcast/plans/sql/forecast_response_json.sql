-- uses: forecast_days, latest_forecast
WITH nested AS (
    SELECT
        day::VARCHAR AS day,
        day_name,
        (count(*) FILTER (place <= 5))::INT AS product_count,
        coalesce(list(published ORDER BY place) FILTER (place <= 5), []) AS products
    FROM forecast_days LEFT JOIN latest_forecast USING (step, day)
    WHERE step <= 10
    GROUP BY day, day_name
)
SELECT
    'ok' AS status,
    'Predicción generada exitosamente para 10 días' AS message,
    min(day) AS first_day,
    max(day) AS last_day,
    count(*)::INT AS day_count,
    list(struct_pack(day, day_name, product_count, products) ORDER BY day) AS days
FROM nested
