-- Every register row with its nine sale columns, the three derived ones and the date as written.
SELECT code_departement, code_commune, deed_date AS date_mutation, nature_mutation,
       lots AS nombre_lots, type_local, area AS surface_reelle_bati, price AS valeur_fonciere,
       rooms AS nombre_pieces_principales, year(deed_date) AS annee_mutation,
       district AS arrondissement, CASE WHEN NOT isnan(price / area) THEN price / area END AS prix_m2,
       register.date_mutation AS date_text
FROM ${register_rows} AS register
