WITH respelled AS (
    SELECT *,
           replace(regexp_replace(replace(valeur_fonciere, ' ', ''), '€$', ''), ',', '.') AS price_text,
           replace(regexp_replace(replace(surface_reelle_bati, ' ', ''), 'm²$', ''), ',', '.') AS area_text
    FROM ${register_rows}
    WHERE code_departement = '75' AND nature_mutation = 'Vente' AND lots = 1
),
mendings AS (
    SELECT id_mutation, district, deed_date, price, area,
           CASE WHEN regexp_full_match(date_mutation, '\d{1,2}/\d{1,2}/\d{4}')
                 AND NOT suffix(date_mutation, '0000')
                THEN CAST(try_strptime(date_mutation, '%d/%m/%Y') AS DATE) END AS mended_date,
           CASE WHEN price IS NULL AND regexp_full_match(price_text, ${number_pattern})
                THEN TRY_CAST(price_text AS DOUBLE) END AS mended_price,
           CASE WHEN area IS NULL AND regexp_full_match(area_text, ${number_pattern})
                THEN TRY_CAST(area_text AS DOUBLE) END AS mended_area
    FROM respelled
)
SELECT id_mutation, coalesce(deed_date, mended_date) AS date_mutation,
       coalesce(price, mended_price) AS valeur_fonciere,
       coalesce(area, mended_area) AS surface_reelle_bati,
       concat_ws(
           ',',
           CASE WHEN mended_date IS NOT NULL THEN 'date' END,
           CASE WHEN mended_price IS NOT NULL THEN 'price' END,
           CASE WHEN mended_area IS NOT NULL THEN 'area' END
       ) AS mended,
       (date_mutation IS NOT NULL AND district BETWEEN 1 AND 20
        AND isfinite(valeur_fonciere) AND valeur_fonciere > 0
        AND isfinite(surface_reelle_bati) AND surface_reelle_bati > 0) IS TRUE AS recovered
FROM mendings
WHERE mended <> ''
