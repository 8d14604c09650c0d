WITH RECURSIVE subjects AS (
    SELECT *, $current_model_id AS model_id FROM $usable_records
), served AS MATERIALIZED (
    SELECT * FROM $nodes WHERE model_id = $current_model_id
), descent AS (
    SELECT *, 0 AS leaf_depth FROM served WHERE node_no = 0
    UNION ALL
    SELECT n.*, d.leaf_depth + 1
    FROM (SELECT tree_no, leaf_depth, unnest([left_node, right_node]) AS node_no FROM descent) d
    JOIN served n USING (tree_no, node_no)
), reached AS (
    SELECT tree_no, node_no, death_event FROM $leaves JOIN subjects USING (model_id, features)
)
SELECT tree_no, node_no, leaf_depth, share AS saved_share, count(death_event) AS record_count,
       count(*) FILTER (death_event = 1) AS positives, avg(death_event) AS observed_share
FROM descent LEFT JOIN reached USING (tree_no, node_no)
WHERE feature_index = -1
GROUP BY ALL
