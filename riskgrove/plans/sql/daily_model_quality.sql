WITH cases AS (
    SELECT make_timestamp(epoch_us(sent_at))::DATE AS cohort, probability, actual,
           (probability > 0.5)::INTEGER AS flagged
    FROM $labelled_results
)
SELECT cohort AS sent_day, count(*) AS result_count, sum(actual)::BIGINT AS positives, auc,
       avg((flagged = actual)::INTEGER) AS accuracy,
       avg(actual) FILTER (flagged = 1) AS precision_score,
       avg(flagged) FILTER (actual = 1) AS recall_score,
       avg((probability - actual) ** 2) AS brier_score,
       avg(-ln(greatest(if(actual = 1, probability, 1 - probability), 1e-15))) AS log_loss
FROM cases JOIN $auc USING (cohort)
GROUP BY cohort, auc
