SELECT code_departement, code_commune, date_mutation, nature_mutation, lots AS nombre_lots, type_local,
       area AS surface_reelle_bati, price AS valeur_fonciere, rooms AS nombre_pieces_principales,
       count(*) AS n_rows, count(DISTINCT id_mutation) AS n_deeds,
       min(received_utc) AS first_received, max(received_utc) AS last_received
FROM ${register_rows}
GROUP BY ALL
HAVING count(*) > 1
