SELECT feature, count(*) - count(cell) AS n_missing, n_missing / count(*) AS missing_fraction,
       100 * missing_fraction AS missing_percent,
       (row_number() OVER (ORDER BY n_missing DESC, feature))::INT AS missing_rank
FROM {{parcel_cells}} GROUP BY feature
