SELECT respondent, if(isnan(age), NULL, age) IS NULL AS age_missing,
       age1stcode IS NULL AS age1stcode_missing, gender IS NULL AS gender_missing,
       yearscode IS NULL AS yearscode_missing, yearscodepro IS NULL AS yearscodepro_missing,
       employment IS NULL AS employment_missing, devtype IS NULL AS devtype_missing,
       if(isnan(convertedcomp), NULL, convertedcomp) IS NULL AS convertedcomp_missing,
       remarks IS NULL AS remarks_missing
FROM developer_survey
