SELECT parcelid, scores[1] AS bathroomcnt_outliers_upper,
       scores[2] AS calculatedfinishedsquarefeet_outliers_upper,
       scores[3] AS lotsizesquarefeet_outliers_upper, scores[4] AS taxvaluedollarcnt_outliers_upper
FROM (
    SELECT parcelid, list(if(x <= fence, 0, x - fence) ORDER BY feature) AS scores
    FROM {{long_tailed_cells}} GROUP BY parcelid
)
