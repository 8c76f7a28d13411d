-- The ROC area follows from the mean rank of the sold rows (Mann and Whitney).
-- uses: scores_since_training, holdout_scores
WITH ranked AS (
    SELECT
        scores.*,
        in_use.predicted AS in_use_predicted,
        rank() OVER (PARTITION BY scores.model_name ORDER BY scores.sale_probability)
            + (count(*) OVER (PARTITION BY scores.model_name, scores.sale_probability) - 1) / 2
            AS mean_rank
    FROM scores_since_training AS scores JOIN holdout_scores AS in_use USING (day, product_id)
)
SELECT
    model_name,
    avg((predicted = sold)::INT) AS accuracy,
    avg((sale_probability - sold) ** 2) AS brier_score,
    (avg(mean_rank) FILTER (sold = 1) - (sum(sold) + 1) / 2) / nullif(sum(1 - sold), 0) AS roc_area,
    count(*) FILTER (predicted = sold AND in_use_predicted <> sold) AS gained_rows,
    count(*) FILTER (predicted <> sold AND in_use_predicted = sold) AS lost_rows
FROM ranked
GROUP BY model_name
