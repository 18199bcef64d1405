SELECT DISTINCT * FROM ${typed_sale_columns}
