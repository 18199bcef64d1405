SELECT code_departement, code_commune, annee_mutation, prix_m2, type_local, nombre_pieces_principales
FROM ${national_sales}
