-- Daily totals of the lines that have a day and a product, 0 where there is nothing to add.
-- uses: dated_lines
SELECT product_id, day, count(*) AS line_count, coalesce(sum(quantity), 0)::BIGINT AS total_sold
FROM dated_lines
WHERE product_id IS NOT NULL AND day IS NOT NULL
GROUP BY product_id, day
