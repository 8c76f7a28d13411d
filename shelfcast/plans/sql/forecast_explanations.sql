-- uses: next_day_features, tree_nodes
WITH RECURSIVE feature_values AS (
    SELECT
        product_id,
        unnest([
            'product_id', 'year', 'month', 'day_of_year', 'day_of_week', 'is_weekend',
            'sold_lag_1', 'sold_last_7', 'sold_last_30'
        ]) AS feature,
        unnest([
            product_id, year, month, day_of_year, day_of_week, is_weekend,
            sold_lag_1, sold_last_7, sold_last_30
        ]) AS feature_value
    FROM next_day_features
),
moves AS (
    SELECT
        unnest((SELECT list(product_id) FROM next_day_features)) AS product_id,
        tree_id,
        0 AS node_no,
        NULL::VARCHAR AS tested,
        NULL::DOUBLE AS share_before
    FROM forest_trees
    WHERE model_name = 'current'
    UNION ALL
    SELECT
        product_id,
        tree_id,
        if(feature_value <= threshold, left_child, right_child),
        feature,
        sale_share
    FROM moves
    JOIN tree_nodes USING (tree_id, node_no)
    JOIN feature_values USING (product_id, feature)
),
visits AS (
    SELECT product_id, node_no, tested, share_before, sale_share, feature IS NULL AS is_leaf
    FROM moves JOIN tree_nodes USING (tree_id, node_no)
)
SELECT
    product_id,
    feature,
    feature_value,
    coalesce(sum(sale_share - share_before) FILTER (tested = feature), 0)
        / count(*) FILTER (is_leaf) AS contribution,
    avg(sale_share) FILTER (node_no = 0) AS base_probability,
    avg(sale_share) FILTER (is_leaf) AS sale_probability
FROM feature_values JOIN visits USING (product_id)
GROUP BY product_id, feature, feature_value
