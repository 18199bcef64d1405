FROM ${housing_rows} WHERE is_original AND district BETWEEN 1 AND 20
