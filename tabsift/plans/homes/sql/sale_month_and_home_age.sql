SELECT parcelid, written AS transactiondate, day AS transaction_date,
       strftime(day, '%m/%Y') AS month_year, monthname(day) AS transaction_month,
       2017 - if(isnan(yearbuilt), NULL, yearbuilt) AS home_age
FROM {{dated_sales}} LEFT JOIN properties_2017 USING (parcelid)
