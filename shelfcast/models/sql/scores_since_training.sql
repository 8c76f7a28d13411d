-- Every saved model's probability for the panel rows from 2024 on.
-- uses: feature_table, daily_leaves
SELECT
    model_name,
    day,
    product_id,
    sold,
    sum(sale_share) / count(*) AS sale_probability,
    (sale_probability > 0.5)::INT AS predicted
FROM feature_table JOIN daily_leaves USING (day)
WHERE day >= DATE '2024-01-01'
    AND product_id > low_1 AND product_id <= high_1
    AND sold_lag_1 > low_7 AND sold_lag_1 <= high_7
    AND sold_last_7 > low_8 AND sold_last_7 <= high_8
    AND sold_last_30 > low_9 AND sold_last_30 <= high_9
GROUP BY model_name, day, product_id, sold
