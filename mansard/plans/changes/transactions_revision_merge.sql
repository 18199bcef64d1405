SELECT id_mutation, revision_id, deed_date AS date_mutation, nature_mutation, code_commune,
       id_parcelle, type_local, area AS surface_reelle_bati, price AS valeur_fonciere
FROM ${revised_rows}
