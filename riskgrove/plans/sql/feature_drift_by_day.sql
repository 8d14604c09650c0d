WITH readings AS (
    SELECT sent_day, unnest(range(1, 12)) AS place, unnest(features) AS x
    FROM (
        SELECT NULL AS sent_day, features FROM $complete_records
        UNION ALL
        SELECT make_timestamp(epoch_us(sent_at))::DATE, features FROM $valid_inputs
    )
), cut_points AS (
    SELECT place, list_distinct([xs[(k * len(xs) + 9) // 10] FOR k IN range(1, 10)]) AS cuts
    FROM (SELECT place, list(x ORDER BY x) AS xs FROM readings WHERE sent_day IS NULL GROUP BY 1)
), shares AS (
    SELECT sent_day, place, len(bins) AS n,
           [greatest(len([b FOR b IN bins IF b = k]) / len(bins), 0.0001) FOR k IN range(10)] AS s
    FROM (
        SELECT sent_day, place, list(len([cut FOR cut IN cuts IF cut < x])) AS bins
        FROM readings JOIN cut_points USING (place)
        GROUP BY sent_day, place
    )
)
SELECT a.sent_day, name AS feature_name, a.n AS message_count,
       list_sum([(a.s[k] - b.s[k]) * ln(a.s[k] / b.s[k]) FOR k IN range(1, 11)]) AS psi
FROM shares a JOIN shares b USING (place) JOIN $fields USING (place)
WHERE a.sent_day IS NOT NULL AND b.sent_day IS NULL
