WITH market AS (
    SELECT code_commune, count(*) AS n, median(prix_m2) AS median_prix_m2 FROM ${home_sales} GROUP BY ALL
)
SELECT code_commune, census.code_commune IS NOT NULL AS in_census, coalesce(n, 0) AS n_sales,
       median_prix_m2, logements AS dwellings,
       CASE WHEN isfinite(logements) AND logements > 0
            THEN 1000 * n_sales / logements END AS sales_per_1000,
       CASE WHEN isfinite(logements) AND logements > 0 AND isfinite(logements_vacants)
            THEN logements_vacants / logements END AS vacancy_rate
FROM market FULL JOIN ${communes} AS census USING (code_commune)
