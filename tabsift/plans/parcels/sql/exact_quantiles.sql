SELECT feature, unnest([0.1, 0.25, 0.5, 0.75]::DOUBLE[]) AS probability, count(x) AS n_values,
       unnest(quantile_cont(x, [0.1, 0.25, 0.5, 0.75])) AS quantile_value
FROM {{parcel_measurements}} GROUP BY feature
