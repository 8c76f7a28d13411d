-- uses: feature_table
SELECT
    day,
    product_id,
    sold_lag_1,
    (sum(sold_lag_1) OVER (ORDER BY product_id, day ROWS 6 PRECEDING))::BIGINT AS carry_last_7,
    (sum(sold_lag_1) OVER (ORDER BY product_id, day ROWS 29 PRECEDING))::BIGINT AS carry_last_30,
    carry_last_7 - sold_last_7 AS leak_7,
    carry_last_30 - sold_last_30 AS leak_30
FROM feature_table
