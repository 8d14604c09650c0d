WITH ranked AS (
    SELECT probability, actual,
           10 * (row_number() OVER (ORDER BY probability DESC, partition_id, msg_offset) - 1)
               // count(*) OVER () + 1 AS decile,
           avg(actual) OVER () AS overall_rate, sum(actual) OVER () AS all_positives
    FROM $labelled_results
)
SELECT decile::INTEGER AS decile, count(*) AS result_count, sum(actual)::BIGINT AS positives,
       min(probability) AS min_probability, max(probability) AS max_probability,
       avg(actual) / nullif(overall_rate, 0) AS lift,
       sum(sum(actual)) OVER (ORDER BY decile) / nullif(all_positives, 0) AS captured_share
FROM ranked
GROUP BY decile, overall_rate, all_positives
