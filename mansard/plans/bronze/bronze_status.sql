SELECT source_key, status, http_status FROM ${bronze_ingest}
