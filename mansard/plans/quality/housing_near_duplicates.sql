-- DuckDB counts edits in bytes, so the characters of each pair are first recoded as single bytes.
WITH entries AS (
    SELECT DISTINCT identifiant, district, financed_in, total, landlord, address
    FROM ${housing_rows}
    WHERE address IS NOT NULL
),
pairs AS (
    SELECT a.identifiant AS identifiant_a, b.identifiant AS identifiant_b,
           a.address AS address_a, b.address AS address_b,
           array_to_string(list_distinct(regexp_extract_all(a.address || b.address, '(?s).')), '') AS used,
           (SELECT string_agg(chr(CAST(range AS INTEGER)), '') FROM range(1, 128)) AS single_bytes
    FROM entries AS a JOIN entries AS b USING (district, financed_in, total, landlord)
    WHERE a.identifiant < b.identifiant
)
SELECT identifiant_a, identifiant_b,
       CAST(min(levenshtein(
           translate(address_a, used, single_bytes), translate(address_b, used, single_bytes)
       )) AS INTEGER) AS edit_distance
FROM pairs
GROUP BY ALL
HAVING edit_distance <= 2
