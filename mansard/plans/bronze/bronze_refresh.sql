WITH stored AS (
    SELECT filename,
           arg_max(sha256, source_key) FILTER (status = 'ok' AND run = 'oldest') AS by_first,
           arg_max(sha256, source_key) FILTER (status = 'ok' AND run = 'newest') AS by_second
    FROM ${source_outcomes}
    GROUP BY filename
)
SELECT filename,
       CASE WHEN by_first IS NULL AND by_second IS NULL THEN 'absent'
            WHEN by_first IS NULL THEN 'new'
            WHEN by_second IS NULL THEN 'stale'
            WHEN by_first = by_second THEN 'unchanged'
            ELSE 'changed' END AS state,
       by_first AS sha256_before, coalesce(by_second, by_first) AS sha256_after
FROM stored
