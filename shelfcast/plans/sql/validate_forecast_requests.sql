WITH texts AS (
    SELECT DISTINCT
        request_id,
        trim(coalesce(horizon_days, '10'), ' ') AS horizon,
        trim(coalesce(top_products, '5'), ' ') AS top_count,
        trim(coalesce(min_probability, '0'), ' ') AS minimum
    FROM forecast_requests
),
numbers AS (
    SELECT
        request_id,
        if(regexp_full_match(horizon, '[+-]?[0-9]+'), try_cast(horizon AS INT), NULL) AS horizon,
        if(regexp_full_match(top_count, '[+-]?[0-9]+'), try_cast(top_count AS INT), NULL)
            AS top_count,
        if(
            regexp_full_match(minimum, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'),
            try_cast(minimum AS DOUBLE),
            NULL
        ) AS minimum
    FROM texts
),
checked AS (
    SELECT
        request_id,
        if(horizon BETWEEN 1 AND 30, horizon, NULL) AS horizon_days,
        if(top_count BETWEEN 1 AND 50, top_count, NULL) AS top_products,
        if(minimum BETWEEN 0 AND 1, abs(minimum), NULL) AS min_probability
    FROM numbers
)
SELECT
    *,
    if(horizon_days IS NULL, ['horizon_days'], [])
        || if(top_products IS NULL, ['top_products'], [])
        || if(min_probability IS NULL, ['min_probability'], []) AS bad_parameters,
    len(bad_parameters) = 0 AS is_valid
FROM checked
