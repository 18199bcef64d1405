SELECT cells_per_degree, CAST(floor(longitude * cells_per_degree) AS BIGINT) AS cell_x,
       CAST(floor(latitude * cells_per_degree) AS BIGINT) AS cell_y, count(*) AS n_sales,
       median(prix_m2) AS median_prix_m2
FROM (SELECT *, unnest([4, 32, 256]) AS cells_per_degree FROM ${located_sales})
GROUP BY ALL
