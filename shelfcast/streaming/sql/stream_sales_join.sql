-- uses: dated_lines
SELECT line_id, sale_id, product_id, quantity, sold_at, day FROM dated_lines
