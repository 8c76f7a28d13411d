-- uses: product_totals, product_totals_after_changes
SELECT
    product_id,
    day,
    CASE
        WHEN older.total_sold IS NULL THEN 'added'
        WHEN newer.total_sold IS NULL THEN 'removed'
        ELSE 'changed'
    END AS change,
    older.total_sold AS old_total,
    newer.total_sold AS new_total
FROM product_totals AS older FULL JOIN product_totals_after_changes AS newer USING (product_id, day)
WHERE old_total IS DISTINCT FROM new_total
