WITH dwellings AS (
    SELECT DISTINCT id_mutation, deed_date AS sale_date, code_departement, code_commune, id_parcelle,
           lot1_numero, adresse_nom_voie, type_local, price, area, rooms, lon AS longitude,
           lat AS latitude, price / area AS prix_m2
    FROM ${register_rows}
    WHERE id_mutation IS NOT NULL AND nature_mutation = 'Vente'
      AND type_local IN ('Appartement', 'Maison')
)
FROM (FROM dwellings QUALIFY count(*) OVER (PARTITION BY id_mutation) = 1)
WHERE sale_date IS NOT NULL AND code_departement IS NOT NULL AND code_commune IS NOT NULL
  AND isfinite(price) AND price > 0 AND isfinite(area) AND area > 0
  AND isfinite(prix_m2) AND prix_m2 > 0
