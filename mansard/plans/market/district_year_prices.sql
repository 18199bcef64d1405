SELECT arrondissement, annee_mutation, count(*) AS n_sales, avg(prix_m2) AS mean_prix_m2,
       quantile_cont(prix_m2, 0.25) AS q1_prix_m2, median(prix_m2) AS median_prix_m2,
       quantile_cont(prix_m2, 0.75) AS q3_prix_m2
FROM ${priced_sales}
GROUP BY ALL
