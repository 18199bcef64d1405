SELECT code_commune, arrondissement,
       CASE WHEN arrondissement IS NULL THEN 'unreadable'
            WHEN arrondissement BETWEEN 1 AND 20 THEN 'ok'
            ELSE 'out_of_range' END AS verdict,
       count(*) AS n_rows,
       count(*) FILTER (
           nature_mutation = 'Vente' AND nombre_lots = 1
           AND valeur_fonciere IS NOT NULL AND surface_reelle_bati IS NOT NULL
       ) AS n_kept,
       arrondissement IS NULL AND n_kept > 0 AS blocks_run
FROM (SELECT DISTINCT * FROM ${sale_rows} WHERE code_departement = '75')
GROUP BY code_commune, arrondissement
