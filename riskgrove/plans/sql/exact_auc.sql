WITH cases AS (SELECT 0 AS cohort, probability, actual FROM $labelled_results)
SELECT count(*) FILTER (actual = 1) AS positives, count(*) FILTER (actual = 0) AS negatives,
       count(DISTINCT probability) AS distinct_scores, (SELECT auc FROM $auc) AS auc
FROM cases
