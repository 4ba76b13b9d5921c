SELECT CASE fips WHEN 6037 THEN 'LA County' WHEN 6059 THEN 'Orange County'
                 WHEN 6111 THEN 'Ventura County' ELSE 'other' END AS county,
       date_trunc('month', day)::DATE AS sale_month, count(*) AS n_sales,
       avg(logerror) AS mean_error, stddev_samp(logerror) AS error_std
FROM {{dated_sales}} LEFT JOIN properties_2017 USING (parcelid)
WHERE day IS NOT NULL GROUP BY ALL
