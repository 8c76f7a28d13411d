-- The catalog after its change log.
SELECT product_id, product_name, description
FROM products ANTI JOIN product_changes USING (product_id)
UNION ALL
SELECT product_id, product_name, description
FROM product_changes
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY change_id DESC) = 1 AND op <> 'delete'
