SELECT * FROM {{home_sales_extract}}
