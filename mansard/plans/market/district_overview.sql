WITH prices AS (
    SELECT arrondissement, count(*) AS n, median(prix_m2) AS median_prix_m2
    FROM ${priced_sales}
    GROUP BY ALL
),
financed AS (SELECT district, sum(total) AS dwellings FROM ${housing_records} GROUP BY ALL)
SELECT arrondissement, coalesce(n, 0) AS n_sales, median_prix_m2,
       CAST(coalesce(dwellings, 0) AS BIGINT) AS social_dwellings,
       residences_principales AS main_homes,
       CASE WHEN isfinite(main_homes) AND main_homes > 0
            THEN 1000 * social_dwellings / main_homes END AS social_per_1000
FROM range(1, 21) AS districts(arrondissement)
LEFT JOIN prices USING (arrondissement)
LEFT JOIN financed ON district = arrondissement
LEFT JOIN ${communes} ON code_commune = CAST(75100 + arrondissement AS VARCHAR)
