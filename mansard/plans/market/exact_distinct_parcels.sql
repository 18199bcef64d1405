-- The counts that the parcel and deed sketches estimate.
SELECT code_departement, year(deed_date) AS deed_year, count(*) AS n_rows,
       count(DISTINCT id_parcelle) AS n_parcels, count(DISTINCT id_mutation) AS n_deeds
FROM ${register_rows}
WHERE code_departement IS NOT NULL AND deed_date IS NOT NULL
GROUP BY code_departement, ROLLUP (year(deed_date))
