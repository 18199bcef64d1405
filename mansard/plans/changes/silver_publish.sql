WITH sales AS (
    SELECT 1 AS release_number, * FROM ${clean_transactions}
    UNION ALL
    SELECT 2, * FROM ${revised_silver}
)
SELECT release_number, 'dvf_transactions_silver.csv' AS silver_path,
       CAST(arrondissement AS DOUBLE) AS arrondissement, annee_mutation, prix_m2, type_local,
       nombre_pieces_principales
FROM sales
UNION ALL BY NAME
SELECT unnest([1, 2]) AS release_number, 'logements_sociaux_silver.csv' AS silver_path, *
FROM ${clean_social_housing}
