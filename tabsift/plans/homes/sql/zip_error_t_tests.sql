WITH errors AS (
    SELECT regionidzip, logerror, avg(logerror) OVER () AS everywhere
    FROM predictions_2017 JOIN properties_2017 USING (parcelid)
    WHERE regionidzip IS NOT NULL AND NOT isnan(logerror)
),
tests AS (
    SELECT regionidzip, count(*) AS n_sales, avg(logerror) AS mean_error,
           any_value(everywhere) AS overall_mean,
           CASE WHEN count(DISTINCT logerror) > 1
                THEN (mean_error - overall_mean) / sqrt(var_samp(logerror) / n_sales)
           END AS statistic,
           statistic ** 2 AS f, 1 AS d1, n_sales - 1 AS d2
    FROM errors GROUP BY regionidzip
)
SELECT * EXCLUDE (f, d1, d2),
       CASE WHEN p_value < 0.05 AND statistic > 0 THEN 'higher'
            WHEN p_value < 0.05 THEN 'lower' ELSE 'not significant' END AS verdict
FROM {{with_p_value}}
