-- uses: validate_forecast_requests, forecast_days, latest_forecast
WITH candidates AS (
    SELECT *, place <= top_products AND sale_probability >= min_probability AS is_listed
    FROM validate_forecast_requests
    JOIN forecast_days ON step <= horizon_days
    LEFT JOIN (SELECT * FROM latest_forecast WHERE place <= 50) USING (step, day)
    WHERE is_valid
)
SELECT
    request_id,
    day,
    (count(*) FILTER (is_listed))::INT AS product_count,
    coalesce(list(published ORDER BY place) FILTER (is_listed), []) AS products
FROM candidates
GROUP BY request_id, day
