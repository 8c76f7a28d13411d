-- One row per node. feature_no is the place, from 1, of the node's feature in model order.
SELECT
    model_name,
    tree_id,
    node_no,
    node.*,
    list_position([
        'product_id', 'year', 'month', 'day_of_year', 'day_of_week', 'is_weekend',
        'sold_lag_1', 'sold_last_7', 'sold_last_30'
    ], node.feature) AS feature_no
FROM (
    SELECT model_name, tree_id, generate_subscripts(nodes, 1) - 1 AS node_no, unnest(nodes) AS node
    FROM forest_trees
)
