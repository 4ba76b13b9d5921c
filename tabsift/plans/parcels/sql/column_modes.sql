SELECT feature, if(data_type != 'string', try_cast(cell AS DOUBLE), NULL) AS mode_number,
       if(data_type = 'string', cell, NULL) AS mode_text, count(cell) AS frequency
FROM {{parcel_cells}} JOIN {{parcel_types}} USING (feature)
WHERE feature NOT IN ('parcelid', 'id')
GROUP BY feature, mode_number, mode_text
QUALIFY row_number() OVER (PARTITION BY feature ORDER BY frequency DESC, mode_number, mode_text) = 1
