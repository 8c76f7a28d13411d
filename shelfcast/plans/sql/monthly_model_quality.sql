-- uses: scores_since_training
SELECT
    date_trunc('month', day)::DATE AS month_start,
    count(*) AS row_count,
    avg(sold) AS sale_rate,
    avg((predicted = sold)::INT) AS accuracy,
    coalesce(avg(sold) FILTER (predicted = 1), 0) AS precision_score,
    coalesce(avg(predicted) FILTER (sold = 1), 0) AS recall_score,
    avg((sale_probability - sold) ** 2) AS brier_score
FROM scores_since_training
WHERE model_name = 'current'
GROUP BY month_start
