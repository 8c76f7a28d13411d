-- uses: holdout_scores
WITH ranked AS (
    SELECT
        day,
        sold,
        row_number() OVER (PARTITION BY day ORDER BY sale_probability DESC, product_id) AS place
    FROM holdout_scores
)
SELECT
    day,
    k,
    least(k, count(*))::INT AS listed,
    (sum(sold) FILTER (place <= k))::INT AS hits,
    sum(sold)::BIGINT AS sold_products,
    hits / listed AS hit_rate,
    hits / nullif(sold_products, 0) AS coverage
FROM (SELECT *, unnest([1, 5, 50]) AS k FROM ranked)
GROUP BY day, k
