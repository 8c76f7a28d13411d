SELECT
    line_id,
    line.sale_id,
    line.product_id,
    quantity,
    sold_at::DATE AS day,
    CASE
        WHEN sale.sale_id IS NULL THEN 'no_header'
        WHEN sold_at IS NULL THEN 'no_date'
        WHEN line.product_id IS NULL THEN 'no_product'
        WHEN products.product_id IS NULL THEN 'uncataloged'
        WHEN quantity IS NULL THEN 'no_quantity'
    END AS reason
FROM sale_details AS line
LEFT JOIN sale_headers AS sale ON sale.sale_id = line.sale_id
LEFT JOIN products ON products.product_id = line.product_id
WHERE reason IS NOT NULL
