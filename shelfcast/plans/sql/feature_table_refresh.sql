-- uses: feature_table, feature_table_after_changes
SELECT
    day,
    product_id,
    CASE
        WHEN older.sold IS NULL THEN 'added'
        WHEN newer.sold IS NULL THEN 'removed'
        ELSE 'changed'
    END AS change,
    newer.total_sold,
    newer.sold,
    newer.sold_lag_1,
    newer.sold_last_7,
    newer.sold_last_30
FROM feature_table AS older FULL JOIN feature_table_after_changes AS newer USING (day, product_id)
WHERE older.total_sold IS DISTINCT FROM newer.total_sold
    OR older.sold_lag_1 <> newer.sold_lag_1
    OR older.sold_last_7 <> newer.sold_last_7
    OR older.sold_last_30 <> newer.sold_last_30
