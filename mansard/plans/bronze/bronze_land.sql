SELECT filename, arg_max(n_bytes, source_key) AS n_bytes, arg_max(sha256, source_key) AS sha256
FROM ${bronze_ingest}
WHERE status = 'ok'
GROUP BY filename
