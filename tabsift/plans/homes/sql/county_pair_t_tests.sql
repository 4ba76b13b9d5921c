WITH counties AS (
    SELECT fips, count(*) AS n, avg(logerror) AS mean, var_samp(logerror) AS v
    FROM {{county_errors}} GROUP BY fips
),
tests AS (
    SELECT a.fips AS fips_a, b.fips AS fips_b, test_name, a.n AS n_a, b.n AS n_b,
           a.mean AS mean_a, b.mean AS mean_b,
           (a.mean - b.mean) / nullif(sqrt(if(
               test_name = 'welch', a.v / a.n + b.v / b.n,
               ((a.n - 1) * a.v + (b.n - 1) * b.v) / (a.n + b.n - 2) * (1 / a.n + 1 / b.n)
           )), 0) AS statistic,
           CASE WHEN statistic IS NULL THEN NULL
                WHEN test_name = 'student' THEN a.n + b.n - 2
                ELSE (a.v / a.n + b.v / b.n) ** 2
                     / ((a.v / a.n) ** 2 / (a.n - 1) + (b.v / b.n) ** 2 / (b.n - 1)) END AS dof,
           statistic ** 2 AS f, 1 AS d1, dof AS d2
    FROM counties AS a JOIN counties AS b ON a.fips < b.fips,
         unnest(['student', 'welch']) AS kinds(test_name)
)
SELECT * EXCLUDE (f, d1, d2), p_value < 0.05 AS reject FROM {{with_p_value}}
