-- New York's clock is 5 hours behind UTC, or 4 from March's second Sunday to November's first.
-- That has been the rule since 2007.
-- uses: dated_lines
WITH switches AS (
    SELECT
        *,
        make_date(year(day), 3, 14) - dayofweek(make_date(year(day), 3, 14))::INT AS spring,
        make_date(year(day), 11, 7) - dayofweek(make_date(year(day), 11, 7))::INT AS autumn
    FROM dated_lines
    WHERE product_id IS NOT NULL AND day IS NOT NULL
),
local_lines AS (
    SELECT
        *,
        sold_at >= spring + INTERVAL 7 HOUR AND sold_at < autumn + INTERVAL 6 HOUR AS is_summer,
        (sold_at - to_hours(if(is_summer, 4, 5)))::DATE AS local_day
    FROM switches
)
SELECT
    product_id,
    local_day AS day,
    sum(quantity)::BIGINT AS total_sold,
    count(*) FILTER (local_day <> sold_at::DATE) AS moved_lines
FROM local_lines
GROUP BY product_id, local_day
