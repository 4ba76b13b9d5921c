SELECT respondent, years[1] AS age1stcode, years[2] AS yearscode, years[3] AS yearscodepro,
       CASE WHEN raw.age1stcode || raw.yearscode || raw.yearscodepro IS NULL THEN 'missing'
            WHEN list_count(years) < 3 THEN 'unreadable' ELSE 'accepted' END AS row_status
FROM {{survey_years}} AS raw
