SELECT id_mutation, code_commune, prix_m2, count(*) OVER peers AS n_peers,
       percent_rank() OVER (PARTITION BY code_commune ORDER BY prix_m2) AS price_percentile,
       prix_m2 / median(prix_m2) OVER peers AS median_ratio
FROM ${home_sales}
WINDOW peers AS (PARTITION BY code_commune)
