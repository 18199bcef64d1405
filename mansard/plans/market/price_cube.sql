SELECT CAST(grouping(arrondissement, annee_mutation, type_local) AS INTEGER) AS total_level,
       arrondissement, annee_mutation, type_local, count(*) AS n_sales,
       avg(prix_m2) AS mean_prix_m2, median(prix_m2) AS median_prix_m2
FROM ${priced_sales}
GROUP BY CUBE (arrondissement, annee_mutation, type_local)
HAVING count(*) > 0
