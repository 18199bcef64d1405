SELECT id_mutation, lag(id_mutation) OVER dwelling AS previous_id, code_departement, sale_date,
       CAST(sale_date - lag(sale_date) OVER dwelling AS INTEGER) AS days_held,
       price / lag(price) OVER dwelling AS price_ratio
FROM ${home_sales}
WHERE id_parcelle IS NOT NULL AND (type_local = 'Maison' OR lot1_numero IS NOT NULL)
WINDOW dwelling AS (PARTITION BY id_parcelle, lot1_numero, type_local, area ORDER BY sale_date, id_mutation)
QUALIFY previous_id IS NOT NULL
