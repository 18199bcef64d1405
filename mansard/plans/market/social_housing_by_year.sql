WITH records AS (
    SELECT district, financed_in, total
    FROM ${housing_records}
    WHERE district = floor(district) AND financed_in BETWEEN 1900 AND 2100
),
years AS (SELECT unnest(range(min(financed_in), max(financed_in) + 1)) AS annee_financement FROM records),
calendar AS (SELECT unnest(range(1, 21)) AS arrondissement, annee_financement FROM years)
SELECT arrondissement, annee_financement,
       count(*) FILTER (financed_in = annee_financement) AS n_records,
       CAST(coalesce(sum(total) FILTER (financed_in = annee_financement), 0) AS BIGINT) AS n_dwellings,
       CAST(coalesce(sum(total), 0) AS BIGINT) AS cumulative_dwellings
FROM calendar LEFT JOIN records ON district = arrondissement AND financed_in <= annee_financement
GROUP BY arrondissement, annee_financement
