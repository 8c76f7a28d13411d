-- The lines that have a header, with the day of their sale.
SELECT line_id, sale_id, product_id, quantity, sold_at, recorded_at, sold_at::DATE AS day
FROM sale_details JOIN sale_headers USING (sale_id)
