-- uses: dated_lines
WITH delays AS (
    SELECT product_id, day, quantity, coalesce(recorded_at::DATE - day, 0) AS delay
    FROM dated_lines JOIN products USING (product_id)
    WHERE day IS NOT NULL
)
SELECT
    product_id,
    day,
    coalesce(sum(quantity) FILTER (delay <= 0), 0)::BIGINT AS total_on_time,
    coalesce(sum(quantity), 0)::BIGINT AS total_final,
    (total_on_time > 0) <> (total_final > 0) AS label_changed,
    count(*) FILTER (delay > 0) AS late_lines,
    max(delay)::INT AS max_delay_days
FROM delays
GROUP BY product_id, day
HAVING late_lines > 0
