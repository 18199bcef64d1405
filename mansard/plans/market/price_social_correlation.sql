WITH points AS (
    SELECT prices.arrondissement, annee_mutation, median_prix_m2 AS y, coalesce(sum(total), 0) AS x
    FROM ${district_year_prices} AS prices
    LEFT JOIN ${housing_records} ON district = prices.arrondissement AND financed_in <= annee_mutation
    WHERE annee_mutation IS NOT NULL AND prices.arrondissement BETWEEN 1 AND 20
    GROUP BY ALL
)
SELECT annee_mutation, count(*) AS n_districts,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(y, x) END AS correlation,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN regr_slope(y, x) END AS slope
FROM points
GROUP BY annee_mutation
