SELECT date_mutation, n_rows, year(deed_date) AS annee_mutation FROM ${date_readings}
