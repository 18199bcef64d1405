WITH answers AS (
    SELECT *, http_status IS NOT DISTINCT FROM 200 AS succeeded,
           row_number() OVER (PARTITION BY url ORDER BY fetched_at, response_id) AS turn
    FROM source_responses
)
SELECT source_key, count(turn) AS n_answers, count(*) FILTER (NOT succeeded) AS n_failures,
       make_timestamp(epoch_us(max(fetched_at) FILTER (succeeded))) AS last_success_at,
       count(turn) - coalesce(max(turn) FILTER (succeeded), 0) AS failure_streak,
       count(DISTINCT coalesce(body, ''::BLOB)) FILTER (succeeded) AS n_editions
FROM source_manifest LEFT JOIN answers USING (url)
GROUP BY source_key
