-- The parcels that have coordinates.
SELECT parcelid AS id, latitude AS x, longitude AS y FROM properties_2017
WHERE NOT isnan(latitude) AND NOT isnan(longitude)
