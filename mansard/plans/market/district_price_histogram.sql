WITH sales AS ${priced_sales},
bands AS (
    SELECT arrondissement, unnest(range(0, 30001, 1000)) AS band_start
    FROM (SELECT DISTINCT arrondissement FROM sales)
)
SELECT arrondissement, band_start,
       count(*) FILTER (prix_m2 >= band_start AND (prix_m2 < band_start + 1000 OR band_start = 30000))
           AS n_sales,
       count(*) FILTER (prix_m2 < band_start + 1000 OR band_start = 30000) / count(*) AS cumulative_share
FROM bands JOIN sales USING (arrondissement)
GROUP BY arrondissement, band_start
