-- uses: feature_table
WITH feature_values AS (
    SELECT
        if(year >= 2024, date_trunc('month', day)::DATE, NULL) AS month_start,
        unnest(['sold', 'sold_last_7', 'sold_last_30']) AS feature,
        unnest([sold, sold_last_7, sold_last_30]) AS feature_value
    FROM feature_table
),
distributions AS (
    SELECT
        month_start,
        feature,
        avg(feature_value) AS mean,
        count(*) AS row_count,
        histogram(feature_value) AS counts
    FROM feature_values
    GROUP BY month_start, feature
)
SELECT
    later.month_start,
    feature,
    training.mean AS train_mean,
    later.mean AS month_mean,
    list_sum([
        abs(
            coalesce(training.counts[v], 0) / training.row_count
            - coalesce(later.counts[v], 0) / later.row_count
        )
        FOR v IN range(31)
    ]) / 2 AS distance
FROM distributions AS later JOIN distributions AS training USING (feature)
WHERE later.month_start IS NOT NULL AND training.month_start IS NULL
