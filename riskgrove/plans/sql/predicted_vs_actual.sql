SELECT predicted, actual, count(*) AS result_count,
       count(*) / sum(count(*)) OVER () AS result_share,
       count(*) FILTER (probability > 0.5) AS above_threshold
FROM $displayed_results
GROUP BY predicted, actual
