-- uses: holdout_scores
WITH counts AS (
    SELECT
        min_percent::INT AS min_percent,
        count(sold) AS kept_rows,
        count(*) FILTER (sold = 1) AS kept_sold,
        (SELECT sum(sold) FROM holdout_scores) AS all_sold
    FROM range(101) AS minimums (min_percent)
    LEFT JOIN holdout_scores ON sale_probability >= min_percent / 100
    GROUP BY min_percent
)
SELECT
    min_percent,
    kept_rows,
    kept_sold,
    coalesce(kept_sold / nullif(kept_rows, 0), 0) AS precision_score,
    coalesce(kept_sold / nullif(all_sold, 0), 0) AS recall_score,
    coalesce(2 * precision_score * recall_score / nullif(precision_score + recall_score, 0), 0)
        AS f1_score
FROM counts
