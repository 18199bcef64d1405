SELECT *, has_transactions AND has_social_housing AND NOT would_abort AS ready
FROM (
    SELECT EXISTS ${measured_rows} AS has_transactions,
           EXISTS ${valid_district_rows} AS has_social_housing,
           EXISTS (FROM ${kept_districts} WHERE arrondissement IS NULL) AS would_abort
)
