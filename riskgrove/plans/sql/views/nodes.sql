-- place is where the tested feature stands in the standard order.
SELECT n.*, count_1 / (count_0 + count_1) AS share, f.place
FROM forest_nodes n
JOIN saved_models m USING (model_id)
LEFT JOIN $fields f ON f.name = m.feature_names[nullif(n.feature_index, -1) + 1]
