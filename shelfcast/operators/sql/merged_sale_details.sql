-- The lines after their change log.
SELECT line_id, sale_id, product_id, quantity
FROM sale_details ANTI JOIN detail_changes USING (line_id)
UNION ALL
SELECT line_id, sale_id, product_id, quantity
FROM detail_changes
QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY change_id DESC) = 1 AND op <> 'delete'
