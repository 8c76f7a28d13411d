-- uses: merged_products, merged_sale_headers, merged_sale_details
SELECT
    line.*,
    sold_at,
    sale.sale_id IS NOT NULL AS has_header,
    product.product_id IS NOT NULL AS in_catalog
FROM merged_sale_details AS line
LEFT JOIN merged_sale_headers AS sale ON sale.sale_id = line.sale_id
LEFT JOIN merged_products AS product ON product.product_id = line.product_id
