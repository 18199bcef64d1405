WITH census AS ${communes},
pairs AS (SELECT code_departement, code_commune, count(*) AS n_rows FROM ${register_rows} GROUP BY ALL)
SELECT pairs.code_departement, pairs.code_commune,
       CASE WHEN pairs.code_commune IS NULL THEN 'no_commune'
            WHEN known.code_commune IS NULL THEN 'unknown_commune'
            WHEN pairs.code_departement IS NULL THEN 'no_department'
            WHEN pairs.code_departement <> known.code_departement THEN 'wrong_department' END AS problem,
       CASE WHEN problem = 'unknown_commune' THEN padded.code_commune END AS suggested_commune,
       n_rows
FROM pairs
LEFT JOIN census AS known ON known.code_commune = pairs.code_commune
LEFT JOIN census AS padded ON padded.code_commune = '0' || pairs.code_commune
WHERE problem IS NOT NULL
