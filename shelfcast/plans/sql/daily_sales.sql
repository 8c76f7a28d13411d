-- uses: dated_lines
SELECT product_id, day, sum(quantity)::BIGINT AS total_sold
FROM dated_lines
GROUP BY product_id, day
