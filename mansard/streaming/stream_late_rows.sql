SELECT code_departement, CAST(date_trunc('week', received_utc) AS DATE) AS week_start,
       count(*) AS n_rows, count(*) FILTER (deed_date IS NULL) AS n_undated,
       count(*) FILTER (CAST(received_utc AS DATE) - deed_date > 180) AS n_late,
       CAST(max(CAST(received_utc AS DATE) - deed_date) AS INTEGER) AS max_lag_days
FROM ${register_rows}
GROUP BY code_departement, week_start
