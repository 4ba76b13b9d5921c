WITH errors AS {{county_errors}},
measured AS (
    SELECT 'anova' AS test_name, fips, logerror AS x FROM errors
    UNION ALL
    SELECT 'levene', fips, abs(logerror - median(logerror) OVER (PARTITION BY fips)) FROM errors
),
centred AS (
    SELECT *, avg(x) OVER (PARTITION BY test_name, fips) AS group_mean,
           avg(x) OVER (PARTITION BY test_name) AS overall_mean
    FROM measured
),
tests AS (
    SELECT test_name, count(*) AS n_sales, count(DISTINCT fips)::INT AS n_groups,
           (n_groups - 1)::BIGINT AS d1, n_sales - n_groups AS d2,
           (sum((group_mean - overall_mean) ** 2) / nullif(d1, 0))
               / (nullif(sum((x - group_mean) ** 2), 0) / d2) AS f
    FROM centred GROUP BY test_name
)
SELECT test_name, n_sales, n_groups, f AS statistic, d1 AS dof_between, d2 AS dof_within,
       p_value, p_value < 0.05 AS reject
FROM {{with_p_value}}
