WITH numbers AS (
    SELECT *,
           CASE WHEN regexp_full_match(COLUMNS('^(?:nombre|nb_|arrond).*'), ${number_pattern})
                THEN TRY_CAST(COLUMNS('^(?:nombre|nb_|arrond).*') AS DOUBLE) END AS "\0_number"
    FROM bronze_social_housing
),
checked AS (
    SELECT *,
           CASE WHEN abs(COLUMNS('(.*)_number')) < 1e15
                 AND COLUMNS('(.*)_number') = floor(COLUMNS('(.*)_number'))
                THEN COLUMNS('(.*)_number') END AS "\1_whole"
    FROM numbers
)
SELECT identifiant, arrondissement, nombre_total_logements_finances, date_maj,
       concat_ws(
           ',',
           CASE WHEN coalesce(identifiant, '') IN ${missing_tokens} THEN 'no_id' END,
           CASE WHEN (arrondissement_number BETWEEN 1 AND 20) IS NOT TRUE THEN 'bad_district'
                WHEN arrondissement_whole IS NULL THEN 'fractional_district' END,
           CASE WHEN (nombre_total_logements_finances_whole > 0) IS NOT TRUE THEN 'bad_total' END,
           CASE WHEN nombre_total_logements_finances_whole <> nb_plai_whole + nb_plus_whole + nb_pls_whole
                THEN 'split_mismatch' END
       ) AS reasons
FROM checked
WHERE reasons <> ''
