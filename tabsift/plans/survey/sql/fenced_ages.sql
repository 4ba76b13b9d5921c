-- The answers that give an age, beside the upper fence of the ages.
SELECT * EXCLUDE (q), q[2] + 1.5 * (q[2] - q[1]) AS upper_fence
FROM (
    SELECT *, quantile_cont(age, [0.25, 0.75]) OVER () AS q FROM developer_survey
    WHERE NOT isnan(age)
)
