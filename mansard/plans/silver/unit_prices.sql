SELECT id_mutation, price AS valeur_fonciere, area AS surface_reelle_bati,
       CASE WHEN NOT isnan(price / area) THEN price / area END AS prix_m2
FROM ${register_rows}
