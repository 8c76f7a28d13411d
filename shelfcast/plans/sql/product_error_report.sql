-- uses: holdout_scores
SELECT
    product_id,
    count(*) FILTER (predicted = 1 AND sold = 1) AS true_pos,
    count(*) FILTER (predicted = 1 AND sold = 0) AS false_pos,
    count(*) FILTER (predicted = 0 AND sold = 1) AS false_neg,
    count(*) FILTER (predicted = 0 AND sold = 0) AS true_neg,
    avg(sold) AS sale_rate,
    avg(sale_probability) AS mean_probability,
    avg((sale_probability - sold) ** 2) AS brier_score
FROM holdout_scores
GROUP BY product_id
