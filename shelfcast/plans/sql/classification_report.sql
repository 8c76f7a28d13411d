-- uses: holdout_scores
WITH counts AS (
    SELECT
        class,
        count(*) FILTER (sold = class) AS support,
        count(*) FILTER (predicted = class) AS predictions,
        count(*) FILTER (sold = class AND predicted = class) AS hits
    FROM (SELECT sold, predicted, unnest([0, 1]) AS class FROM holdout_scores)
    GROUP BY class
    HAVING support + predictions > 0
),
classes AS (
    SELECT
        *,
        coalesce(hits / nullif(predictions, 0), 0) AS p,
        coalesce(hits / nullif(support, 0), 0) AS r,
        coalesce(2 * p * r / nullif(p + r, 0), 0) AS f,
        support / sum(support) OVER () AS weight
    FROM counts
)
SELECT class::VARCHAR AS entry, p AS precision_score, r AS recall_score, f AS f1_score, support
FROM classes
UNION ALL
SELECT 'accuracy', NULL, NULL, sum(hits) / sum(support), sum(support)::BIGINT FROM classes
UNION ALL
SELECT 'macro avg', avg(p), avg(r), avg(f), sum(support)::BIGINT FROM classes
UNION ALL
SELECT 'weighted avg', sum(p * weight), sum(r * weight), sum(f * weight), sum(support)::BIGINT
FROM classes
