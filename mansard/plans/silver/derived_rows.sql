SELECT * EXCLUDE (date_text) FROM ${sale_rows}
