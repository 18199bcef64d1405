-- The nine sale columns of every register row.
SELECT code_departement, code_commune, date_mutation, nature_mutation, lots AS nombre_lots, type_local,
       area AS surface_reelle_bati, price AS valeur_fonciere, rooms AS nombre_pieces_principales
FROM ${register_rows}
