-- Each row of subjects(model_id, features) with its model's scores.
-- The shares are added in a fixed order, so that rows with the same leaves tie.
WITH sums AS (
    SELECT model_id, features, list_sum(list(share ORDER BY tree_no)) AS raw_1,
           sum(1 - share) AS raw_0,
           if(abs(raw_1 / count(*) - 0.5) <= 1e-12, 0.5, raw_1 / count(*)) AS probability
    FROM $leaves
    GROUP BY model_id, features
)
SELECT *, (probability > 0.5)::INTEGER AS predicted
FROM subjects LEFT JOIN sums USING (model_id, features)
