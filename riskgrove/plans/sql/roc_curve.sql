WITH points AS (
    SELECT DISTINCT probability AS cut_off,
           count(*) FILTER (actual = 1) OVER (ORDER BY probability DESC) AS true_positives,
           count(*) FILTER (actual = 0) OVER (ORDER BY probability DESC) AS false_positives
    FROM $labelled_results
)
SELECT *, true_positives / nullif(max(true_positives) OVER (), 0) AS true_positive_rate,
       false_positives / nullif(max(false_positives) OVER (), 0) AS false_positive_rate,
       true_positives / (true_positives + false_positives) AS precision_score
FROM points
