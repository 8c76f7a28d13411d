-- uses: feature_table
WITH feature_values AS (
    SELECT
        sold,
        unnest([
            'year', 'month', 'day_of_year', 'day_of_week', 'is_weekend',
            'sold_lag_1', 'sold_last_7', 'sold_last_30'
        ]) AS feature,
        unnest([
            year, month, day_of_year, day_of_week, is_weekend, sold_lag_1, sold_last_7, sold_last_30
        ])::INT AS feature_value
    FROM feature_table
    WHERE year < 2024
)
SELECT
    feature,
    feature_value,
    count(*) AS row_count,
    sum(sold)::BIGINT AS sold_rows,
    avg(sold) AS sale_rate,
    avg(sold) / (SELECT nullif(avg(sold), 0) FROM feature_values) AS lift
FROM feature_values
GROUP BY feature, feature_value
