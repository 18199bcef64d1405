SELECT code_commune, count(*) AS n_rows,
       CASE WHEN code_commune NOT IN ${missing_tokens} THEN right(code_commune, 2) END AS suffix
FROM bronze_transactions
GROUP BY code_commune
