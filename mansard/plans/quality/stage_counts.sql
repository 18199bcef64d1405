WITH counted AS (
    SELECT 'transactions' AS dataset,
           (SELECT count(*) FROM bronze_transactions) AS loaded,
           (SELECT count(*) FROM ${distinct_rows}) AS n_distinct,
           (SELECT count(*) FROM (SELECT DISTINCT * FROM ${single_lot_paris_rows})) AS filtered,
           (SELECT count(*) FROM (SELECT DISTINCT * FROM ${measured_rows})) AS final
    UNION ALL
    SELECT 'social_housing', count(*), count(*) FILTER (is_original), NULL,
           count(*) FILTER (is_original AND district BETWEEN 1 AND 20)
    FROM ${housing_rows}
)
SELECT dataset, loaded, loaded - n_distinct AS duplicates, filtered, final FROM counted
