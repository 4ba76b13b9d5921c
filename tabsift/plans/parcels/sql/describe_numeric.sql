SELECT feature, count(x) AS n_values, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min_value,
       quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3,
       max(x) AS max_value, max(x) - min(x) AS value_range
FROM (
    SELECT feature, try_cast(cell AS DOUBLE) AS x
    FROM {{parcel_cells}} JOIN {{parcel_types}} USING (feature)
    WHERE data_type != 'string' AND feature NOT IN ('parcelid', 'id')
) GROUP BY feature
