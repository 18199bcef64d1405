WITH written AS (
    SELECT 'transactions' AS dataset, count(*) AS n_rows FROM ${clean_transactions}
    UNION ALL
    SELECT 'social_housing', count(*) FROM ${housing_records}
)
SELECT dataset, 'written' AS status, n_rows, min(n_rows) OVER () > 0 AS ready FROM written
