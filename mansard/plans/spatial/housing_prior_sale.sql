WITH programmes AS (
    SELECT DISTINCT identifiant, district AS arrondissement, address, financed_in AS annee_financement
    FROM ${housing_records}
    WHERE identifiant IS NOT NULL AND address IS NOT NULL AND financed_in IS NOT NULL
),
sales AS (
    SELECT id_mutation, deed_date AS sale_date, price, district,
           trim(regexp_replace(upper(adresse_numero || ' ' || adresse_nom_voie), '\s+', ' ', 'g'), ' ')
               AS sold_address
    FROM ${register_rows}
    WHERE code_departement = '75' AND nature_mutation = 'Vente' AND id_mutation IS NOT NULL
      AND isfinite(price) AND price > 0
)
SELECT programmes.*, id_mutation, sale_date, price
FROM programmes
LEFT JOIN sales
       ON district = arrondissement AND sold_address = address AND year(sale_date) <= annee_financement
QUALIFY row_number() OVER (
    PARTITION BY identifiant, arrondissement, address, annee_financement
    ORDER BY sale_date DESC, id_mutation, price DESC
) = 1
