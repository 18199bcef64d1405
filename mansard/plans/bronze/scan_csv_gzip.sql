SELECT CASE WHEN COLUMNS(* EXCLUDE (received_at)) NOT IN ${missing_tokens}
            THEN COLUMNS(* EXCLUDE (received_at)) END
FROM bronze_transactions
