FROM ${single_lot_paris_rows} WHERE valeur_fonciere IS NOT NULL AND surface_reelle_bati IS NOT NULL
