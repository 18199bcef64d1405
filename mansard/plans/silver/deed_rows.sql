-- The rows of the register and of its revisions: missing cells as null, and typed readings added.
WITH raw AS (FROM bronze_transactions UNION ALL BY NAME FROM transaction_revisions),
cells AS (
    SELECT revision_id, is_deleted, received_at,
           CASE WHEN COLUMNS(* EXCLUDE (revision_id, is_deleted, received_at)) NOT IN ${missing_tokens}
                THEN COLUMNS(* EXCLUDE (revision_id, is_deleted, received_at)) END
    FROM raw
),
numbers AS (
    SELECT *,
           CASE WHEN regexp_full_match(COLUMNS('^(?:valeur|surface|nombre|l.*itude).*'), ${number_pattern})
                THEN TRY_CAST(COLUMNS('^(?:valeur|surface|nombre|l.*itude).*') AS DOUBLE) END AS "\0_number"
    FROM cells
)
SELECT * RENAME (
           valeur_fonciere_number AS price, surface_reelle_bati_number AS area,
           nombre_lots_number AS lots, longitude_number AS lon, latitude_number AS lat
       ),
       CASE WHEN abs(nombre_pieces_principales_number) < 1e15
             AND nombre_pieces_principales_number = floor(nombre_pieces_principales_number)
            THEN TRY_CAST(nombre_pieces_principales_number AS BIGINT) END AS rooms,
       CASE WHEN regexp_full_match(date_mutation, '\d{4}-\d{1,2}-\d{1,2}') AND date_mutation >= '0001'
            THEN TRY_CAST(date_mutation AS DATE) END AS deed_date,
       CASE WHEN regexp_full_match(right(code_commune, 2), '\s*[+-]?\d+\s*')
            THEN TRY_CAST(right(code_commune, 2) AS BIGINT) END AS district,
       make_timestamp(epoch_us(received_at)) AS received_utc
FROM numbers
