SELECT DISTINCT feature, x AS distinct_value FROM {{parcel_measurements}}
