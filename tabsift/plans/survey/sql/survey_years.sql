-- The answers with their three year columns as a list of numbers; null where unreadable.
SELECT *, [
    CASE WHEN regexp_full_match(written, '[0-9]{1,9}') THEN try_cast(written AS BIGINT)
         ELSE MAP {'Younger than 5 years': 4, 'Older than 85': 85, 'More than 50 years': 50,
                   'Less than 1 year': 0}[written] END
    FOR written IN [age1stcode, yearscode, yearscodepro]
] AS years
FROM developer_survey
