WITH trials AS (
    SELECT probability, actual, unnest(range(101)) AS step FROM $labelled_results
), counts AS (
    SELECT step::INTEGER AS threshold_percent,
           count(*) FILTER (probability > step / 100 AND actual = 1) AS tp,
           count(*) FILTER (probability > step / 100 AND actual = 0) AS fp,
           count(*) FILTER (probability <= step / 100 AND actual = 1) AS fn,
           count(*) FILTER (probability <= step / 100 AND actual = 0) AS tn
    FROM range(101) steps(step) LEFT JOIN trials USING (step)
    GROUP BY step
), measures AS (
    SELECT *, tp / nullif(tp + fp, 0) AS precision_score, tp / nullif(tp + fn, 0) AS recall_score,
           tn / nullif(tn + fp, 0) AS specificity, 2 * tp / nullif(2 * tp + fp + fn, 0) AS f1_score
    FROM counts
)
SELECT *, f1_score IS NOT NULL
          AND row_number() OVER (ORDER BY f1_score DESC NULLS LAST, threshold_percent) = 1 is_best
FROM measures
