-- The weighted leaf that each distinct point of the caller's `inputs` reaches in each tree of its `models`.
WITH RECURSIVE
trees AS (SELECT model_path, feature_std, generate_subscripts(trees, 1) AS tree_no, unnest(trees) AS tree FROM models),
nodes AS (
    SELECT model_path, tree_no, tree.weight, generate_subscripts(tree.nodes, 1) - 1 AS position,
        unnest(tree.nodes, recursive := true)
    FROM trees
),
points AS (
    SELECT DISTINCT tx_amount, terminal_id, hour,
        [tx_amount, terminal_id, hour, (hour // 6 = 0)::INT, (hour // 6 = 1)::INT, (hour // 6 = 2)::INT] AS features
    FROM inputs
),
walk AS (
    SELECT model_path, tree_no, tx_amount, terminal_id, hour, 0 AS position,
        list_transform(features, lambda value, i: coalesce(value / nullif(feature_std[i], 0), 0)) AS scaled
    FROM points, trees
    UNION ALL
    SELECT model_path, tree_no, tx_amount, terminal_id, hour,
        if(scaled[feature + 1] <= threshold, left_node, right_node), scaled
    FROM walk JOIN nodes USING (model_path, tree_no, position)
    WHERE feature IS NOT NULL
)
SELECT model_path, tree_no, tx_amount, terminal_id, hour, weight * leaf_value AS value
FROM walk JOIN nodes USING (model_path, tree_no, position)
WHERE feature IS NULL
