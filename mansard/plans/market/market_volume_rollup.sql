WITH sales AS (
    SELECT CAST(year(sale_date) AS INTEGER) AS sale_year, code_region, sold.code_departement, price, area
    FROM ${home_sales} AS sold LEFT JOIN ${communes} USING (code_commune)
)
SELECT sale_year,
       CASE grouping(code_region, code_departement)
            WHEN 0 THEN 'department' WHEN 1 THEN 'region' ELSE 'country' END AS geo_level,
       code_region, code_departement, count(*) AS n_sales, sum(price) AS total_price,
       sum(price) / sum(area) AS pooled_prix_m2
FROM sales
GROUP BY sale_year, ROLLUP (code_region, code_departement)
