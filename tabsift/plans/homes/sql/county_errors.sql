-- The error of every sale in one of the three counties.
SELECT fips::INT AS fips, logerror
FROM predictions_2017 JOIN properties_2017 USING (parcelid)
WHERE fips IN (6037, 6059, 6111) AND NOT isnan(logerror)
