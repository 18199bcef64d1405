-- The counts that the duplicate sketch estimates.
SELECT code_departement, count(*) AS n_rows, count(DISTINCT typed) AS n_distinct
FROM ${typed_sale_columns} AS typed
GROUP BY code_departement
