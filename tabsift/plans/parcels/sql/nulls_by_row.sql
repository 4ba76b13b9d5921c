SELECT parcelid, (count(*) - count(cell))::INT AS n_missing,
       100 * n_missing / count(*) AS missing_percent
FROM {{parcel_cells}} GROUP BY parcelid
