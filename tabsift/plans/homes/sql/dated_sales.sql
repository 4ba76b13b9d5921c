-- All sales, with the day parsed where it is valid and NaN as null.
SELECT parcelid, if(isnan(logerror), NULL, logerror) AS logerror, transactiondate AS written,
       CASE WHEN regexp_full_match(transactiondate, '\d{4}-\d\d-\d\d|\d{4}/\d\d/\d\d')
                 AND NOT starts_with(transactiondate, '0000')
            THEN try_cast(replace(transactiondate, '/', '-') AS DATE) END AS day
FROM predictions_2017
