SELECT DISTINCT feature, cell AS distinct_value
FROM {{parcel_cells}} JOIN {{parcel_types}} USING (feature)
WHERE data_type != 'double' AND feature NOT IN ('parcelid', 'id')
