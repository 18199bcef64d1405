SELECT identifiant, version_date AS date_maj, total AS nb_logmt_total_finance,
       district AS arrondissement, bailleur
FROM ${housing_rows}
WHERE identifiant IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY identifiant
    ORDER BY version_date DESC NULLS LAST, total DESC NULLS LAST, district DESC NULLS LAST,
             bailleur DESC NULLS LAST
) = 1
