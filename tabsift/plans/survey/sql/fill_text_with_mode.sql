WITH answers AS (
    SELECT respondent, [nullif(choice, '?') FOR choice IN [gender, employment, devtype]] AS choices
    FROM developer_survey
),
counts AS (
    SELECT i, choices[i] AS choice, count(choices[i]) AS n
    FROM (SELECT *, unnest([1, 2, 3]) AS i FROM answers) GROUP BY ALL
),
fills AS (
    SELECT list(choice ORDER BY i) AS modes
    FROM (SELECT i, first(choice ORDER BY n DESC, choice) AS choice FROM counts GROUP BY i)
)
SELECT respondent, filled[1] AS gender, filled[2] AS employment, filled[3] AS devtype,
       (list_count(filled) - list_count(choices))::INT AS n_filled
FROM (SELECT *, [coalesce(choices[i], modes[i]) FOR i IN [1, 2, 3]] AS filled FROM answers, fills)
