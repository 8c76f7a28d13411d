-- uses: feature_table
WITH classes AS (
    SELECT sold, count(*) AS class_rows FROM feature_table WHERE year < 2024 GROUP BY sold
),
weights AS (
    SELECT sold, sum(class_rows) OVER () / (count(*) OVER () * class_rows) AS class_weight
    FROM classes
)
SELECT
    day,
    product_id,
    if(year < 2024, 'train', 'test') AS split,
    [
        product_id, year, month, day_of_year, day_of_week, is_weekend,
        sold_lag_1, sold_last_7, sold_last_30
    ]::DOUBLE[] AS features,
    sold,
    if(year < 2024, class_weight, NULL) AS weight
FROM feature_table LEFT JOIN weights USING (sold)
WHERE year <= 2024
