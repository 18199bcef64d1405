WITH daily AS (
    SELECT identifiant, version_date AS valid_from, total, bailleur
    FROM ${housing_rows}
    WHERE identifiant IS NOT NULL AND version_date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY identifiant, version_date ORDER BY total DESC NULLS LAST, bailleur DESC NULLS LAST
    ) = 1
),
starts AS (
    FROM daily
    WINDOW days AS (PARTITION BY identifiant ORDER BY valid_from)
    QUALIFY row_number() OVER days = 1 OR total IS DISTINCT FROM lag(total) OVER days
         OR bailleur IS DISTINCT FROM lag(bailleur) OVER days
)
SELECT identifiant, CAST(row_number() OVER periods AS INTEGER) AS version_number, valid_from,
       lead(valid_from) OVER periods AS valid_to, total AS nb_logmt_total_finance, bailleur
FROM starts
WINDOW periods AS (PARTITION BY identifiant ORDER BY valid_from)
