WITH sales AS MATERIALIZED (FROM ${located_sales} WHERE code_departement = '75'),
sites AS MATERIALIZED (
    FROM ${housing_records} WHERE identifiant IS NOT NULL AND abs(lon) <= 180 AND abs(lat) <= 90
),
pairs AS (
    SELECT id_mutation, identifiant,
           2 * 6371000 * asin(least(1, sqrt(
               sin(radians(lat - sales.latitude) / 2) ** 2
               + cos(radians(lat)) * cos(radians(sales.latitude))
                 * sin(radians(lon - sales.longitude) / 2) ** 2
           ))) AS metres
    FROM sales JOIN sites ON lat BETWEEN sales.latitude - 0.005 AND sales.latitude + 0.005
),
tied AS (
    FROM pairs WHERE metres <= 500 QUALIFY metres <= min(metres) OVER (PARTITION BY id_mutation) + 1e-6
)
SELECT id_mutation, min(identifiant) AS identifiant, min(metres) AS distance_m
FROM sales LEFT JOIN tied USING (id_mutation)
GROUP BY id_mutation
