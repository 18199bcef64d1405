SELECT code_departement, code_commune, date_mutation, nature_mutation, nombre_lots, type_local,
       surface_reelle_bati, valeur_fonciere, nombre_pieces_principales
FROM ${scan_csv_gzip}
