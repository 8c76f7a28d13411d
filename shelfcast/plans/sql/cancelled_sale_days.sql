-- uses: dated_lines
SELECT
    product_id,
    day,
    (sum(quantity) FILTER (quantity > 0))::BIGINT AS units_sold,
    (-sum(quantity) FILTER (quantity < 0))::BIGINT AS units_returned,
    units_sold - units_returned AS total_sold
FROM dated_lines JOIN products USING (product_id)
WHERE day IS NOT NULL
GROUP BY product_id, day
HAVING max(quantity) > 0 AND sum(quantity) <= 0
