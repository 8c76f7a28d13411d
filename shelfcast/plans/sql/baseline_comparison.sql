-- uses: feature_table, holdout_scores
WITH lags AS (
    SELECT
        day,
        product_id,
        sold_lag_1,
        sold_last_7,
        lag(sold, 7, 0) OVER (PARTITION BY product_id ORDER BY day) AS sold_lag_7
    FROM feature_table
),
guesses AS (
    SELECT
        sold,
        unnest(['model', 'never', 'yesterday', 'week_ago', 'any_last_7']) AS method,
        unnest([predicted, 0, sold_lag_1, sold_lag_7, (sold_last_7 > 0)::INT]) AS guess
    FROM holdout_scores JOIN lags USING (day, product_id)
)
SELECT
    method,
    count(*) FILTER (guess = 1 AND sold = 1) AS true_pos,
    count(*) FILTER (guess = 1 AND sold = 0) AS false_pos,
    count(*) FILTER (guess = 0 AND sold = 1) AS false_neg,
    count(*) FILTER (guess = 0 AND sold = 0) AS true_neg,
    avg((guess = sold)::INT) AS accuracy,
    coalesce(2 * true_pos / nullif(2 * true_pos + false_pos + false_neg, 0), 0) AS f1_score
FROM guesses
GROUP BY method
