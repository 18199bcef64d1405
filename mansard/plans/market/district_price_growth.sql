WITH ranked AS (
    SELECT arrondissement, annee_mutation, median_prix_m2 AS price,
           first_value(median_prix_m2) OVER (PARTITION BY arrondissement ORDER BY annee_mutation) AS base,
           CAST(rank() OVER (PARTITION BY annee_mutation ORDER BY median_prix_m2 DESC) AS INTEGER)
               AS price_rank
    FROM ${district_year_prices}
    WHERE annee_mutation IS NOT NULL AND arrondissement BETWEEN 1 AND 20
)
SELECT this.arrondissement, this.annee_mutation, this.price AS median_prix_m2,
       this.price / earlier.price AS year_ratio, 100 * this.price / this.base AS price_index,
       this.price_rank, earlier.price_rank - this.price_rank AS rank_gain
FROM ranked AS this
LEFT JOIN ranked AS earlier
       ON earlier.arrondissement = this.arrondissement
      AND earlier.annee_mutation = this.annee_mutation - 1
