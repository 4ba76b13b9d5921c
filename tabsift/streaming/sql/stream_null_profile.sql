SELECT feature, count(*) AS n_rows, count(*) - count(cell) AS n_missing,
       n_missing / n_rows AS missing_fraction, 5 * n_missing > n_rows AS too_sparse
FROM {{parcel_cells}} GROUP BY feature
