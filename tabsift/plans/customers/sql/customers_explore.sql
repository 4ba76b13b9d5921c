WITH sides AS (
    SELECT unnest(['gender', 'age']) AS question, unnest([is_male = 1, age <= 40]) AS in_a,
           spending_score::DOUBLE AS x
    FROM {{flagged_customers}} WHERE spending_score IS NOT NULL
),
samples AS (
    SELECT question, in_a, count(*) AS n, avg(x) AS mean, var_samp(x) AS v,
           avg(off) AS off_mean, var_samp(off) AS off_v
    FROM (SELECT *, abs(x - median(x) OVER (PARTITION BY question, in_a)) AS off FROM sides)
    GROUP BY ALL
),
tests AS (
    SELECT question, test_name, coalesce(a.n, 0) AS n_a, coalesce(b.n, 0) AS n_b,
           a.mean AS mean_a, b.mean AS mean_b,
           (1 / a.n + 1 / b.n) / (a.n + b.n - 2) AS pooling,
           CASE test_name
               WHEN 'levene' THEN (a.off_mean - b.off_mean) ** 2
                   / nullif(((a.n - 1) * a.off_v + (b.n - 1) * b.off_v) * pooling, 0)
               WHEN 'student' THEN (a.mean - b.mean)
                   / nullif(sqrt(((a.n - 1) * a.v + (b.n - 1) * b.v) * pooling), 0)
               ELSE (a.mean - b.mean) / nullif(sqrt(a.v / a.n + b.v / b.n), 0)
           END AS statistic,
           CASE WHEN statistic IS NULL THEN NULL
                WHEN test_name != 'welch' THEN a.n + b.n - 2
                ELSE (a.v / a.n + b.v / b.n) ** 2
                     / ((a.v / a.n) ** 2 / (a.n - 1) + (b.v / b.n) ** 2 / (b.n - 1)) END AS dof,
           if(test_name = 'levene', statistic, statistic ** 2) AS f, 1 AS d1, dof AS d2
    FROM unnest(['gender', 'age']) AS asked(question)
         LEFT JOIN (FROM samples WHERE in_a) AS a USING (question)
         LEFT JOIN (FROM samples WHERE NOT in_a) AS b USING (question),
         unnest(['levene', 'student', 'welch']) AS kinds(test_name)
)
SELECT * EXCLUDE (pooling, f, d1, d2), p_value < 0.05 AS reject,
       test_name = if(
           bool_or(test_name = 'levene' AND p_value < 0.05) OVER (PARTITION BY question),
           'welch', 'student'
       ) AS chosen
FROM {{with_p_value}}
