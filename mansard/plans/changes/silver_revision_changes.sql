WITH releases AS (
    SELECT *, false AS revised FROM ${clean_transactions}
    UNION ALL
    SELECT *, true FROM ${revised_silver}
),
counted AS (
    SELECT * EXCLUDE (revised), count(*) FILTER (NOT revised) AS n_before,
           count(*) FILTER (revised) AS n_after
    FROM releases
    GROUP BY ALL
)
SELECT *, n_after - n_before AS net_change FROM counted WHERE n_after <> n_before
