WITH sales AS (
    SELECT code_commune, CAST(date_trunc('month', sale_date) AS DATE) AS sold_in, prix_m2
    FROM ${home_sales}
),
calendar AS (
    SELECT code_commune,
           CAST(unnest(generate_series(min(sold_in), max(sold_in), INTERVAL 1 MONTH)) AS DATE) AS sale_month
    FROM sales
    GROUP BY code_commune
)
SELECT calendar.code_commune, sale_month, count(*) FILTER (sold_in = sale_month) AS n_sales,
       count(prix_m2) AS n_sales_12m, median(prix_m2) AS median_12m
FROM calendar
LEFT JOIN sales
       ON sales.code_commune = calendar.code_commune
      AND sold_in BETWEEN sale_month - INTERVAL 11 MONTH AND sale_month
GROUP BY calendar.code_commune, sale_month
