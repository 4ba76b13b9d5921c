WITH cells AS (
    SELECT unnest(['age', 'age_capped']) AS feature, unnest([age, least(age, upper_fence)]) AS x
    FROM {{fenced_ages}}
),
sizes AS (SELECT DISTINCT feature, 20 AS n_bins FROM cells)
SELECT * FROM {{left_closed_bins}}
