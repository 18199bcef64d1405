SELECT valeur_fonciere, count(*) AS n_rows,
       CASE WHEN regexp_full_match(valeur_fonciere, ${number_pattern})
            THEN TRY_CAST(valeur_fonciere AS DOUBLE) END AS price
FROM bronze_transactions
GROUP BY valeur_fonciere
