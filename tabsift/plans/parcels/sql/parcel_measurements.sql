-- Every cell of the tax roll's double columns; null where it is missing.
SELECT feature, try_cast(cell AS DOUBLE) AS x
FROM {{parcel_cells}} JOIN {{parcel_types}} USING (feature)
WHERE data_type = 'double'
