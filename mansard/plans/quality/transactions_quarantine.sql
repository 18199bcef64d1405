WITH checked AS (
    SELECT *,
           CASE WHEN regexp_full_match(COLUMNS('^(?:valeur|surface|nombre).*'), ${number_pattern})
                THEN TRY_CAST(COLUMNS('^(?:valeur|surface|nombre).*') AS DOUBLE) END AS "\0_number",
           CASE WHEN regexp_full_match(right(code_commune, 2), '\s*[+-]?\d+\s*')
                THEN TRY_CAST(right(code_commune, 2) AS BIGINT) END AS district
    FROM bronze_transactions LEFT JOIN ${date_readings} USING (date_mutation)
    WHERE code_departement = '75' AND nature_mutation = 'Vente'
)
SELECT id_mutation, date_mutation, code_commune, valeur_fonciere, surface_reelle_bati,
       make_timestamp(epoch_us(received_at)) AS received_at,
       concat_ws(
           ',',
           CASE WHEN deed_date IS NULL THEN 'bad_date' END,
           CASE WHEN coalesce(valeur_fonciere, '') IN ${missing_tokens} THEN 'no_price'
                WHEN (isfinite(valeur_fonciere_number) AND valeur_fonciere_number > 0) IS NOT TRUE
                THEN 'bad_price' END,
           CASE WHEN coalesce(surface_reelle_bati, '') IN ${missing_tokens} THEN 'no_area'
                WHEN (isfinite(surface_reelle_bati_number) AND surface_reelle_bati_number > 0) IS NOT TRUE
                THEN 'bad_area' END,
           CASE WHEN (district BETWEEN 1 AND 20) IS NOT TRUE THEN 'bad_district' END
       ) AS reasons
FROM checked
WHERE nombre_lots_number = 1 AND reasons <> ''
