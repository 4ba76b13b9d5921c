SELECT parcelid, taxvaluedollarcnt,
       row_number() OVER (ORDER BY taxvaluedollarcnt DESC NULLS LAST, parcelid) AS sort_position
FROM {{parcels_without_nan}}
