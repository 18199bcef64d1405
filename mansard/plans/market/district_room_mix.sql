SELECT arrondissement, type_local,
       CASE WHEN nombre_pieces_principales >= 5 THEN '5+'
            WHEN nombre_pieces_principales >= 1 THEN CAST(nombre_pieces_principales AS VARCHAR)
            ELSE 'unknown' END AS room_class,
       count(*) AS n_sales,
       count(*) / sum(count(*)) OVER (PARTITION BY arrondissement) AS district_share,
       median(prix_m2) AS median_prix_m2
FROM ${priced_sales}
WHERE type_local IN ('Appartement', 'Maison')
GROUP BY arrondissement, type_local, room_class
