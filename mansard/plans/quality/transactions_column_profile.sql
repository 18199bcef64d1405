WITH cells AS (FROM ${scan_csv_gzip}),
names AS (SELECT column_name FROM (DESCRIBE bronze_transactions) WHERE column_name <> 'received_at'),
present AS (FROM cells UNPIVOT (cell FOR column_name IN (COLUMNS(*)))),
tops AS (
    SELECT column_name, cell AS top_value, count(*) AS top_count
    FROM present
    GROUP BY column_name, cell
    QUALIFY row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, cell) = 1
)
SELECT column_name, (SELECT count(*) FROM cells) - count(cell) AS n_missing, count(cell) AS n_values,
       count(*) FILTER (regexp_full_match(cell, ${number_pattern})) AS n_numbers,
       count(TRY_CAST(cell AS DATE))
           FILTER (regexp_full_match(cell, '\d{4}-\d{1,2}-\d{1,2}') AND cell >= '0001') AS n_dates,
       count(DISTINCT cell) AS n_distinct, max(length(cell)) AS max_length,
       min(top_value) AS top_value, coalesce(min(top_count), 0) AS top_count
FROM names LEFT JOIN present USING (column_name) LEFT JOIN tops USING (column_name)
GROUP BY column_name
