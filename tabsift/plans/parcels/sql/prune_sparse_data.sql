WITH cells AS (SELECT * FROM {{parcel_cells}} WHERE feature != 'id'),
dense AS (SELECT feature FROM cells GROUP BY ALL HAVING count(cell) >= round_even(count(*) / 2, 0))
SELECT parcelid, count(*)::INT AS n_kept_columns, count(cell)::INT AS n_values,
       coalesce(string_agg(feature, ',' ORDER BY place) FILTER (cell IS NULL), '')
           AS missing_columns
FROM cells SEMI JOIN dense USING (feature)
GROUP BY parcelid HAVING count(cell) >= round_even(3 * count(*) / 4, 0)
