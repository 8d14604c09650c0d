WITH cases AS (
    SELECT probability, actual, unnest([
        {factor: 'age', level: floor(age / 10) * 10},
        {factor: 'anaemia', level: anaemia},
        {factor: 'diabetes', level: diabetes},
        {factor: 'high_blood_pressure', level: high_blood_pressure},
        {factor: 'sex', level: sex},
        {factor: 'smoking', level: smoking}]) AS cohort
    FROM $labelled_results
)
SELECT cohort.factor, cohort.level AS factor_value, count(*) AS result_count,
       sum(actual)::BIGINT AS positives, count(*) FILTER (probability > 0.5) AS flagged,
       avg((probability > 0.5)::INTEGER) FILTER (actual = 1) AS recall_score, auc
FROM cases JOIN $auc USING (cohort)
GROUP BY ALL
