SELECT CASE WHEN COLUMNS(*)::VARCHAR != '' THEN COLUMNS(*) END FROM {{home_sales_extract}}
