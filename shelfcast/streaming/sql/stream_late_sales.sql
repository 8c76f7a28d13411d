WITH delays AS (
    SELECT sold_at::DATE AS day, greatest(coalesce(recorded_at::DATE - day, 0), 0) AS delay
    FROM sale_headers
    WHERE sold_at IS NOT NULL
)
SELECT
    day,
    count(*) AS sale_count,
    count(*) FILTER (delay = 0) AS on_time,
    count(*) FILTER (delay = 1) AS next_day,
    count(*) FILTER (delay BETWEEN 2 AND 7) AS within_week,
    count(*) FILTER (delay > 7) AS after_week,
    max(delay)::INT AS max_delay_days
FROM delays
GROUP BY day
