SELECT identifiant, district AS arrondissement, total AS nb_logmt_total_finance
FROM ${housing_rows}
WHERE district BETWEEN 1 AND 20
