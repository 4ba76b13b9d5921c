WITH cells AS (SELECT * FROM {{parcel_measurements}} WHERE x IS NOT NULL)
SELECT * FROM {{right_closed_bins}}
