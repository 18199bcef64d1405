FROM ${typed_sale_columns}
WHERE code_departement = '75' AND nature_mutation = 'Vente' AND nombre_lots = 1
