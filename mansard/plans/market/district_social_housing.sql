SELECT district AS arrondissement, count(*) AS n_records,
       CAST(coalesce(sum(total), 0) AS BIGINT) AS n_dwellings,
       CAST(coalesce(sum(plai), 0) AS BIGINT) AS n_plai,
       CAST(coalesce(sum(plus), 0) AS BIGINT) AS n_plus,
       CAST(coalesce(sum(pls), 0) AS BIGINT) AS n_pls,
       coalesce(sum(total), 0) / nullif(sum(sum(total)) OVER (), 0) AS city_share
FROM ${housing_records}
GROUP BY district
