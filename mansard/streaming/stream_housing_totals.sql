SELECT arrondissement, count(*) AS n_programmes,
       CAST(coalesce(sum(nb_logmt_total_finance), 0) AS BIGINT) AS n_dwellings
FROM ${housing_latest_merge}
WHERE arrondissement BETWEEN 1 AND 20
GROUP BY arrondissement
