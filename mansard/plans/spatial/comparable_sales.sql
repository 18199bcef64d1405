WITH sales AS MATERIALIZED ${located_sales},
pairs AS (
    SELECT sale.id_mutation, other.id_mutation AS other_id, other.sale_date, other.prix_m2,
           2 * 6371000 * asin(least(1, sqrt(
               sin(radians(other.latitude - sale.latitude) / 2) ** 2
               + cos(radians(other.latitude)) * cos(radians(sale.latitude))
                 * sin(radians(other.longitude - sale.longitude) / 2) ** 2
           ))) AS metres
    FROM sales AS sale JOIN sales AS other USING (code_commune, type_local)
    WHERE sale.sale_date - other.sale_date BETWEEN 1 AND 365
),
comparables AS (
    SELECT *, row_number() OVER (
               PARTITION BY id_mutation ORDER BY round(metres), sale_date DESC, other_id
           ) AS place
    FROM pairs
    WHERE metres <= 1000
    QUALIFY place <= 5
)
SELECT id_mutation, CAST(count(place) AS INTEGER) AS n_comparables,
       arg_min(other_id, place) AS nearest_id, median(comparables.prix_m2) * area AS estimated_price
FROM sales LEFT JOIN comparables USING (id_mutation)
GROUP BY id_mutation, area
