WITH deed_lines AS (FROM ${register_rows} WHERE id_mutation IS NOT NULL),
deeds AS (
    SELECT id_mutation, min(deed_date) AS deed_date, max(price) FILTER (isfinite(price)) AS price,
           count(DISTINCT price) FILTER (isfinite(price)) > 1 AS price_conflict,
           count(DISTINCT id_parcelle) AS n_parcels
    FROM deed_lines
    GROUP BY id_mutation
),
dwellings AS (
    SELECT id_mutation, count(*) AS n, sum(area) FILTER (isfinite(area) AND area > 0) AS dwelling_area
    FROM (SELECT DISTINCT id_mutation, id_parcelle, lot1_numero, type_local, area FROM deed_lines)
    WHERE type_local IN ('Appartement', 'Maison')
    GROUP BY id_mutation
)
SELECT deeds.*, coalesce(n, 0) AS n_dwellings, dwelling_area, price / dwelling_area AS prix_m2
FROM deeds LEFT JOIN dwellings USING (id_mutation)
