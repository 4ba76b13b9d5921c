SELECT feature, count(cell) AS n_values,
       count(DISTINCT if(cell = '-0.0', '0.0', cell)) AS n_distinct
FROM {{parcel_cells}} GROUP BY feature
