-- The typed census table.
SELECT CASE WHEN COLUMNS('^code_') NOT IN ${missing_tokens} THEN COLUMNS('^code_') END,
       CASE WHEN regexp_full_match(COLUMNS('^(logements|residences|appartements)'), ${number_pattern})
            THEN TRY_CAST(COLUMNS('^(logements|residences|appartements)') AS DOUBLE) END
FROM census_housing
WHERE census_housing.code_commune NOT IN ${missing_tokens}
