SELECT parcelid, transactiondate, logerror,
       (logerror - avg(logerror) OVER ()) / nullif(stddev_samp(logerror) OVER (), 0) AS z_score
FROM predictions_2017 WHERE NOT isnan(logerror)
QUALIFY abs(z_score) > 3
