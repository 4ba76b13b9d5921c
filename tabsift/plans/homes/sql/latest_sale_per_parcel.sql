WITH sales AS (
    SELECT *, max(day) OVER (PARTITION BY parcelid) AS last_day
    FROM {{dated_sales}} WHERE year(day) = 2017
)
SELECT parcelid, last_day AS transaction_date,
       max(logerror) FILTER (day = last_day) AS logerror,
       count(*) AS n_sales,
       count(*) FILTER (day = last_day) AS n_on_last_day
FROM sales GROUP BY ALL
