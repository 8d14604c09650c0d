-- The AUC of each cohort in cases(cohort, probability, actual), from the positives' mean rank.
SELECT cohort, (avg(mid_rank) FILTER (actual = 1) - (sum(actual) + 1) / 2)
               / nullif(sum(1 - actual), 0) AS auc
FROM (
    SELECT cohort, actual, rank() OVER (PARTITION BY cohort ORDER BY probability)
           + (count(*) OVER (PARTITION BY cohort, probability) - 1) / 2 AS mid_rank
    FROM cases
)
GROUP BY cohort
