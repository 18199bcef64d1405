WITH fenced AS (
    SELECT arrondissement, annee_mutation, prix_m2, type_local, nombre_pieces_principales,
           q1_prix_m2 - 1.5 * (q3_prix_m2 - q1_prix_m2) AS low_fence,
           q3_prix_m2 + 1.5 * (q3_prix_m2 - q1_prix_m2) AS high_fence
    FROM ${priced_sales} JOIN ${district_year_prices} USING (arrondissement, annee_mutation)
)
SELECT *, CASE WHEN prix_m2 < low_fence THEN 'low' ELSE 'high' END AS side
FROM fenced
WHERE prix_m2 NOT BETWEEN low_fence AND high_fence
