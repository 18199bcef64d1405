SELECT arrondissement, CAST(date_trunc('month', date_mutation) AS DATE) AS sale_month,
       count(*) AS n_sales, avg(prix_m2) AS mean_prix_m2, min(prix_m2) AS min_prix_m2,
       max(prix_m2) AS max_prix_m2
FROM ${priced_sales}
WHERE date_mutation IS NOT NULL
GROUP BY ALL
