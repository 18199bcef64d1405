FROM ${national_sales} WHERE code_departement = '75' AND arrondissement IS NOT NULL
