SELECT date_mutation, count(*) AS n_rows,
       CASE WHEN regexp_full_match(date_mutation, '\d{4}-\d{1,2}-\d{1,2}') AND date_mutation >= '0001'
            THEN TRY_CAST(date_mutation AS DATE) END AS deed_date
FROM bronze_transactions
GROUP BY date_mutation
