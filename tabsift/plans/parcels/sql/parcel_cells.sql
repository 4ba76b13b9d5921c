-- Every cell of the tax roll as text, with its column's position; null where it is missing.
SELECT line AS parcelid, feature, cell,
       list_position((SELECT list(column_name) FROM (DESCRIBE properties_2017)), feature) AS place
FROM (SELECT parcelid AS line, COLUMNS(*)::VARCHAR FROM {{parcels_without_nan}})
     UNPIVOT INCLUDE NULLS (cell FOR feature IN (COLUMNS(* EXCLUDE (line))))
