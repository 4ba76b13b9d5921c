SELECT feature, data_type, count(cell) AS n_values
FROM {{parcel_cells}} JOIN {{parcel_types}} USING (feature) GROUP BY ALL
