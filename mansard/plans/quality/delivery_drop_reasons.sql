WITH outcomes AS (
    SELECT CAST(date_trunc('month', received_utc) AS DATE) AS received_month,
           CASE WHEN row_number() OVER copies > 1 THEN 'duplicate'
                WHEN code_departement IS DISTINCT FROM '75' THEN 'other_department'
                WHEN nature_mutation IS DISTINCT FROM 'Vente' THEN 'not_a_sale'
                WHEN lots IS DISTINCT FROM 1 THEN 'not_one_lot'
                WHEN price IS NULL THEN 'no_price'
                WHEN area IS NULL THEN 'no_area'
                ELSE 'kept' END AS outcome
    FROM ${register_rows}
    WINDOW copies AS (
        PARTITION BY code_departement, code_commune, date_mutation, nature_mutation, lots,
                     type_local, area, price, rooms
        ORDER BY received_utc
    )
)
SELECT received_month, outcome, count(*) AS n_rows,
       count(*) / sum(count(*)) OVER (PARTITION BY received_month) AS month_share
FROM outcomes
GROUP BY received_month, outcome
