SELECT * RENAME (nombre_total_logements_finances AS nb_logmt_total_finance) FROM bronze_social_housing
