WITH RECURSIVE node AS MATERIALIZED (
    SELECT * FROM $nodes WHERE model_id = $current_model_id
), walk AS (
    SELECT r.record_id, r.features, n.*, NULL::INTEGER AS credited, 0::DOUBLE AS credit
    FROM (SELECT *, 0 AS node_no FROM $complete_records) r JOIN node n USING (node_no)
    UNION ALL
    SELECT w.record_id, w.features, n.*, w.place, n.share - w.share
    FROM walk w
    JOIN node n ON n.tree_no = w.tree_no
     AND n.node_no = if(w.features[w.place] <= w.threshold, w.left_node, w.right_node)
), sums AS (
    SELECT record_id, avg(share) FILTER (node_no = 0) AS base_rate,
           avg(share) FILTER (feature_index = -1) AS probability,
           count(*) FILTER (node_no = 0) AS trees, list({place: credited, credit: credit}) AS steps
    FROM walk
    GROUP BY record_id
)
SELECT record_id, base_rate,
       [coalesce(list_sum([s.credit FOR s IN steps IF s.place = k]), 0) / trees
        FOR k IN range(1, 12)] AS contributions,
       probability
FROM sums
