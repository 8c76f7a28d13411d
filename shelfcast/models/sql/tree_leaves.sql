-- One row per leaf. A row reaches it if each Nth feature is above low_N and at most high_N.
-- uses: tree_nodes
WITH RECURSIVE paths AS (
    SELECT
        tree_id,
        0 AS node_no,
        ['-inf'::DOUBLE FOR i IN range(9)] AS low,
        ['inf'::DOUBLE FOR i IN range(9)] AS high
    FROM forest_trees
    UNION ALL
    SELECT
        tree_id,
        unnest([left_child, right_child]),
        unnest([low, [if(i = feature_no, greatest(x, threshold), x) FOR x, i IN low]]),
        unnest([[if(i = feature_no, least(x, threshold), x) FOR x, i IN high], high])
    FROM paths JOIN tree_nodes USING (tree_id, node_no)
    WHERE feature IS NOT NULL
)
SELECT
    model_name,
    sale_share,
    low[1] AS low_1, high[1] AS high_1, low[2] AS low_2, high[2] AS high_2,
    low[3] AS low_3, high[3] AS high_3, low[4] AS low_4, high[4] AS high_4,
    low[5] AS low_5, high[5] AS high_5, low[6] AS low_6, high[6] AS high_6,
    low[7] AS low_7, high[7] AS high_7, low[8] AS low_8, high[8] AS high_8,
    low[9] AS low_9, high[9] AS high_9
FROM paths JOIN tree_nodes USING (tree_id, node_no)
WHERE feature IS NULL
