WITH costs AS (
    SELECT *, 2 * count_0 * count_1 / (count_0 + count_1) AS cost FROM forest_nodes
), gains AS (
    SELECT n.model_id, n.tree_no, n.feature_index, n.cost - l.cost - r.cost AS gain,
           sum(n.cost - l.cost - r.cost) OVER (PARTITION BY n.model_id, n.tree_no) AS tree_gain
    FROM costs n
    JOIN costs l ON (l.model_id, l.tree_no, l.node_no) = (n.model_id, n.tree_no, n.left_node)
    JOIN costs r ON (r.model_id, r.tree_no, r.node_no) = (n.model_id, n.tree_no, n.right_node)
), parts AS (
    SELECT *, CASE WHEN tree_gain > 1e-9 THEN gain / tree_gain END
              / count(DISTINCT tree_no) FILTER (tree_gain > 1e-9) OVER (PARTITION BY model_id) part
    FROM gains
), features AS (
    SELECT model_id, unnest(feature_names) AS feature_name,
           generate_subscripts(feature_names, 1) - 1 AS feature_index
    FROM saved_models
)
SELECT model_id, feature_name, count(gain) AS split_count, coalesce(sum(part), 0) AS importance
FROM features LEFT JOIN parts USING (model_id, feature_index)
GROUP BY model_id, feature_name
