-- Every housing row with its cells read as numbers and as whole numbers. Of rows that are equal,
-- with all-number columns compared by value, exactly one is marked as the original.
WITH cells AS (SELECT row_number() OVER () AS row_id, * FROM ${housing_csv_export}),
numbers AS (
    SELECT row_id,
           CASE WHEN regexp_full_match(COLUMNS(* EXCLUDE (row_id)), ${number_pattern})
                THEN TRY_CAST(COLUMNS(* EXCLUDE (row_id)) AS DOUBLE) END
    FROM cells
),
wholes AS (
    SELECT CASE WHEN abs(COLUMNS(*)) < 1e15 AND COLUMNS(*) = floor(COLUMNS(*))
                THEN TRY_CAST(COLUMNS(*) AS BIGINT) END
    FROM numbers
),
compared AS (
    SELECT row_id,
           CASE WHEN bool_and(regexp_full_match(COLUMNS(* EXCLUDE (row_id)), ${number_pattern})) OVER ()
                THEN CAST(TRY_CAST(COLUMNS(* EXCLUDE (row_id)) AS DOUBLE) + 0.0 AS VARCHAR)
                ELSE COLUMNS(* EXCLUDE (row_id)) END
    FROM cells
),
originals AS (SELECT min(row_id) AS first_id, * EXCLUDE (row_id) FROM compared GROUP BY ALL)
SELECT cells.*, row_id IN (SELECT first_id FROM originals) AS is_original,
       numbers.arrondissement AS district, numbers.longitude AS lon, numbers.latitude AS lat,
       wholes.nombre_total_logements_finances AS total, wholes.annee_financement AS financed_in,
       wholes.nb_plai AS plai, wholes.nb_plus AS plus, wholes.nb_pls AS pls,
       CASE WHEN regexp_full_match(cells.date_maj, '\d{4}-\d{1,2}-\d{1,2}') AND cells.date_maj >= '0001'
            THEN TRY_CAST(cells.date_maj AS DATE) END AS version_date,
       nullif(trim(regexp_replace(upper(cells.adresse), '\s+', ' ', 'g'), ' '), '') AS address,
       nullif(trim(regexp_replace(upper(cells.bailleur), '\s+', ' ', 'g'), ' '), '') AS landlord
FROM cells JOIN numbers USING (row_id) JOIN wholes USING (row_id)
