SELECT parcelid, transactiondate AS transaction_date, max(logerror) AS logerror, fips,
       taxvaluedollarcnt
FROM {{home_sales_extract}} GROUP BY ALL
