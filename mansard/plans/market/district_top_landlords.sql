SELECT CAST(district AS BIGINT) AS arrondissement,
       CAST(row_number() OVER (PARTITION BY district ORDER BY sum(total) DESC, landlord) AS INTEGER)
           AS landlord_rank,
       landlord, CAST(sum(total) AS BIGINT) AS n_dwellings,
       sum(total) / sum(sum(total)) OVER (PARTITION BY district) AS district_share
FROM ${housing_records}
WHERE district = floor(district) AND total > 0 AND landlord IS NOT NULL
GROUP BY district, landlord
QUALIFY landlord_rank <= 3
