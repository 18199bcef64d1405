SELECT district AS arrondissement, total AS nb_logmt_total_finance FROM ${housing_records}
