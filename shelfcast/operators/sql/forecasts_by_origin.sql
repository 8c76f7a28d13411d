-- Recursive forecasts by the model in use: 30 days from the last day, and 10 from 1, 7 and 14 days
-- before it and from each month end of 2024. labels holds a product's last 30, newest first.
-- uses: sales_calendar, daily_panel, daily_leaves
WITH RECURSIVE origins AS (
    SELECT origin_day, max(horizon) AS horizon
    FROM (
        SELECT max(day) - unnest([0, 1, 7, 14]) AS origin_day, unnest([30, 10, 10, 10]) AS horizon
        FROM sales_calendar
        UNION ALL
        SELECT day, 10 FROM sales_calendar WHERE year(day) = 2024 AND day = last_day(day)
    )
    GROUP BY origin_day
),
look_back AS (
    SELECT *, unnest((SELECT list(product_id) FROM products)) AS product_id
    FROM (SELECT *, origin_day - unnest(range(30))::INT AS day FROM origins)
),
steps AS (
    SELECT
        origin_day,
        horizon,
        product_id,
        0 AS step,
        NULL::DOUBLE AS sale_probability,
        list(coalesce(sold, 0) ORDER BY day DESC) AS labels
    FROM look_back LEFT JOIN daily_panel USING (day, product_id)
    GROUP BY origin_day, horizon, product_id
    UNION ALL
    SELECT
        origin_day,
        horizon,
        product_id,
        step + 1,
        sum(sale_share) / count(*),
        list_prepend((sum(sale_share) / count(*) > 0.5)::INT, any_value(labels)[:29])
    FROM (
        SELECT
            *,
            origin_day + step + 1 AS day,
            labels[1] AS sold_lag_1,
            list_sum(labels[:7])::INT AS sold_last_7,
            list_sum(labels)::INT AS sold_last_30
        FROM steps
        WHERE step < horizon
    )
    JOIN daily_leaves USING (day)
    WHERE model_name = 'current'
        AND product_id > low_1 AND product_id <= high_1
        AND sold_lag_1 > low_7 AND sold_lag_1 <= high_7
        AND sold_last_7 > low_8 AND sold_last_7 <= high_8
        AND sold_last_30 > low_9 AND sold_last_30 <= high_9
    GROUP BY origin_day, horizon, product_id, step
)
SELECT
    origin_day,
    (SELECT max(day) FROM sales_calendar) - origin_day AS days_back,
    step,
    origin_day + step AS day,
    product_id,
    sale_probability,
    sale_probability > 0.5 AS will_sell,
    row_number() OVER (PARTITION BY origin_day, step ORDER BY sale_probability DESC, product_id)
        AS place
FROM steps
WHERE step > 0
