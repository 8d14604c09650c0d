SELECT to_timestamp(floor(epoch_us(sent_at) / 3600000000) * 3600) AS hour_start,
       count(*) AS result_count, avg(probability) AS mean_probability,
       count(*) FILTER (probability > 0.5 AND actual = 1) AS tp,
       count(*) FILTER (probability > 0.5 AND actual = 0) AS fp,
       count(*) FILTER (probability <= 0.5 AND actual = 1) AS fn,
       count(*) FILTER (probability <= 0.5 AND actual = 0) AS tn,
       count(*) - count(*) FILTER (actual IN (0, 1)) AS unlabelled
FROM $scored_results
GROUP BY 1
