WITH rebuilt AS (
    SELECT arrondissement, annee_mutation, count(*) AS n_sales, median(prix_m2) AS median_prix_m2
    FROM ${revised_silver}
    WHERE annee_mutation IS NOT NULL AND isfinite(prix_m2) AND prix_m2 > 0
    GROUP BY ALL
)
SELECT rebuilt.*, earlier.n_sales AS previous_n_sales, earlier.median_prix_m2 AS previous_median
FROM rebuilt LEFT JOIN ${district_year_prices} AS earlier USING (arrondissement, annee_mutation)
