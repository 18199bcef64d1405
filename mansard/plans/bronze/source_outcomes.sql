-- What becomes of each source, once with each url's oldest answer and once with its newest.
WITH answers AS (
    SELECT 'oldest' AS run, * FROM source_responses
    QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at, response_id) = 1
    UNION ALL
    SELECT 'newest' AS run, * FROM source_responses
    QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, response_id DESC) = 1
),
attempts AS (SELECT *, unnest(['oldest', 'newest']) AS run FROM source_manifest)
SELECT run, source_key, filename,
       CASE WHEN http_status IS DISTINCT FROM 200 THEN 'fetch_failed'
            WHEN contains(filename, '/') OR filename IN ('', '.', '..') OR strlen(filename) > 255
            THEN 'write_failed'
            ELSE 'ok' END AS status,
       http_status,
       CASE WHEN status = 'ok' THEN octet_length(coalesce(body, ''::BLOB)) END AS n_bytes,
       CASE WHEN status = 'ok' THEN sha256(coalesce(body, ''::BLOB)) END AS sha256
FROM attempts LEFT JOIN answers USING (url, run)
