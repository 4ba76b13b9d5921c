SELECT feature, cell AS value_text, count(*) AS n_parcels,
       row_number() OVER (PARTITION BY feature ORDER BY count(*) DESC, cell) AS count_rank
FROM {{parcel_cells}} JOIN {{parcel_types}} USING (feature)
WHERE data_type != 'double' AND feature NOT IN ('parcelid', 'id') AND cell IS NOT NULL
GROUP BY feature, cell
