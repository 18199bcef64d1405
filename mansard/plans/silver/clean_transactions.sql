SELECT arrondissement, annee_mutation, prix_m2, type_local, nombre_pieces_principales
FROM ${clean_transactions_detail}
