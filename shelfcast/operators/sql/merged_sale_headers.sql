-- The headers after their change log.
SELECT sale_id, sold_at, recorded_at, note
FROM sale_headers ANTI JOIN header_changes USING (sale_id)
UNION ALL
SELECT sale_id, sold_at, recorded_at, note
FROM header_changes
QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY change_id DESC) = 1 AND op <> 'delete'
