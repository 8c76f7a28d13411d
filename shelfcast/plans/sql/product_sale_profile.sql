-- uses: daily_panel
WITH stretches AS (
    SELECT *, day - (row_number() OVER (PARTITION BY product_id, sold ORDER BY day))::INT AS stretch
    FROM daily_panel
),
lengths AS (
    SELECT *, count(*) OVER (PARTITION BY product_id, sold, stretch) AS stretch_days FROM stretches
)
SELECT
    product_id,
    coalesce(sum(sold), 0)::INT AS sale_days,
    coalesce(avg(sold), 0) AS sale_rate,
    min(day) FILTER (sold = 1) AS first_sale_day,
    max(day) FILTER (sold = 1) AS last_sale_day,
    coalesce(first_sale_day - min(day), count(day))::INT AS days_before_first,
    coalesce(max(day) - last_sale_day, count(day))::INT AS days_since_last,
    coalesce(max(stretch_days * sold), 0)::INT AS longest_run,
    coalesce(max(stretch_days * (1 - sold)), 0)::INT AS longest_gap
FROM products LEFT JOIN lengths USING (product_id)
GROUP BY product_id
