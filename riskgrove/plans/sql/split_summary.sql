WITH sizes AS (
    SELECT count(*) AS everything, count(*) FILTER (death_event = 0) AS c0,
           count(*) FILTER (death_event = 1) AS c1
    FROM clinical_records
), quotas AS (
    SELECT *, c0 + c1 AS n, (3 * n + 9) // 10 AS h,
           CASE WHEN n = 0 THEN 0 ELSE c1 * h // n + (c1 * h % n > c0 * h % n)::INTEGER END AS h1
    FROM sizes
), sides(split, row_count, negatives, positives) AS (
    SELECT 'train', n - h, c0 - (h - h1), c1 - h1 FROM quotas
    UNION ALL SELECT 'holdout', h, h - h1, h1 FROM quotas
    UNION ALL SELECT 'unlabelled', everything - n, 0, 0 FROM quotas
    UNION ALL SELECT 'all', everything, c0, c1 FROM quotas
)
SELECT *, positives / nullif(negatives + positives, 0) AS positive_share FROM sides
