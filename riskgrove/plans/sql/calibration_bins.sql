WITH bins AS (
    SELECT len([k FOR k IN range(1, 10) IF probability >= k / 10])::INTEGER AS bin_no,
           count(*) AS result_count, sum(actual)::BIGINT AS positives,
           avg(probability) AS mean_probability, avg(actual) AS observed_rate
    FROM $labelled_results
    GROUP BY 1
)
SELECT *, sum(result_count * abs(mean_probability - observed_rate)) OVER ()
          / sum(result_count) OVER () AS calibration_error
FROM bins
