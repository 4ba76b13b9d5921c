SELECT feature, value, count(*) AS n_values
FROM (
    SELECT unnest(['age', 'age_capped']) AS feature, unnest([age, least(age, upper_fence)]) AS value
    FROM {{fenced_ages}}
) GROUP BY ALL
