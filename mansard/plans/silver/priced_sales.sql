FROM ${clean_transactions_detail} WHERE isfinite(prix_m2) AND prix_m2 > 0
