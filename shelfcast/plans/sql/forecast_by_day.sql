-- uses: forecast_days, latest_forecast
WITH listed AS (
    SELECT step, list(published ORDER BY place) AS products
    FROM latest_forecast
    WHERE place <= 50 AND sale_probability >= 0.9::DOUBLE
    GROUP BY step
)
SELECT
    day::VARCHAR AS day,
    day_name,
    coalesce(len(listed.products), 0)::INT AS product_count,
    coalesce(listed.products, []) AS products
FROM forecast_days LEFT JOIN listed USING (step)
