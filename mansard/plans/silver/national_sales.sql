-- The distinct single-lot sales with a price and an area, in any department.
SELECT * EXCLUDE (date_text)
FROM (SELECT DISTINCT * FROM ${sale_rows})
WHERE code_departement IS NOT NULL AND nature_mutation = 'Vente' AND nombre_lots = 1
  AND valeur_fonciere IS NOT NULL AND surface_reelle_bati IS NOT NULL
