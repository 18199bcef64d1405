-- The silver rows of the corrected register.
SELECT district AS arrondissement, year(deed_date) AS annee_mutation,
       CASE WHEN NOT isnan(price / area) THEN price / area END AS prix_m2, type_local,
       rooms AS nombre_pieces_principales
FROM ${revised_rows}
WHERE code_departement = '75' AND nature_mutation = 'Vente' AND lots = 1
  AND price IS NOT NULL AND area IS NOT NULL AND district IS NOT NULL
GROUP BY code_commune, district, date_mutation, deed_date, type_local, area, price, rooms
