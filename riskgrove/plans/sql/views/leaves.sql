-- The leaf of every tree for each row of subjects(model_id, features).
WITH RECURSIVE node AS MATERIALIZED ($nodes), walk AS (
    SELECT s.features, n.*
    FROM (SELECT DISTINCT model_id, features FROM subjects) s
    JOIN node n ON n.model_id = s.model_id AND n.node_no = 0
    UNION ALL
    SELECT w.features, n.*
    FROM walk w
    JOIN node n ON n.model_id = w.model_id AND n.tree_no = w.tree_no
     AND n.node_no = if(w.features[w.place] <= w.threshold, w.left_node, w.right_node)
)
SELECT model_id, features, tree_no, node_no, share FROM walk WHERE feature_index = -1
