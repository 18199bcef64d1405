WITH dropped AS (
    SELECT *, trim(regexp_replace(upper(arrondissement), '\s+', ' ', 'g'), ' ') AS label,
           trim(regexp_replace(code_postal, '\s+', ' ', 'g'), ' ') AS postcode
    FROM ${housing_rows}
    WHERE is_original AND (district BETWEEN 1 AND 20) IS NOT TRUE
),
recovered AS (
    SELECT *,
           coalesce(
               TRY_CAST(regexp_extract(label, '^750(0[1-9]|1\d|20)$', 1) AS BIGINT),
               TRY_CAST(regexp_extract(label, '^(PARIS )?(0?[1-9]|1\d|20)(ER|E|EME|ÈME)?$', 2) AS BIGINT)
           ) AS by_label,
           TRY_CAST(regexp_extract(postcode, '^750(0[1-9]|1\d|20)$', 1) AS BIGINT) AS by_postcode
    FROM dropped
)
SELECT identifiant, recovered.arrondissement AS raw_arrondissement,
       coalesce(by_label, by_postcode) AS arrondissement,
       CASE WHEN by_label IS NOT NULL THEN 'label'
            WHEN by_postcode IS NOT NULL THEN 'postcode'
            ELSE 'none' END AS method,
       total AS nb_logmt_total_finance
FROM recovered
