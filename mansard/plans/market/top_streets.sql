WITH streets AS (
    SELECT code_commune,
           nullif(trim(regexp_replace(upper(adresse_nom_voie), '\s+', ' ', 'g'), ' '), '') AS street,
           count(*) AS n_sales, median(prix_m2) AS median_prix_m2
    FROM ${home_sales}
    GROUP BY ALL
)
SELECT code_commune,
       CAST(row_number() OVER (
           PARTITION BY code_commune ORDER BY median_prix_m2 DESC, n_sales DESC, street
       ) AS INTEGER) AS street_rank,
       street, n_sales, median_prix_m2
FROM streets
WHERE street IS NOT NULL AND n_sales >= 5
QUALIFY street_rank <= 10
