SELECT id_mutation, code_commune, district AS arrondissement,
       CASE WHEN district IS NULL
            THEN 'Unreadable district in code_commune ' || coalesce(code_commune, 'null') END AS error
FROM ${register_rows}
WHERE code_departement = '75' AND nature_mutation = 'Vente' AND lots = 1
  AND price IS NOT NULL AND area IS NOT NULL
