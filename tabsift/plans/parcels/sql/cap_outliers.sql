SELECT parcelid, capped[1] AS bathroomcnt_capped, capped[2] AS calculatedfinishedsquarefeet_capped,
       capped[3] AS lotsizesquarefeet_capped, capped[4] AS taxvaluedollarcnt_capped, n_capped
FROM (
    SELECT parcelid, list(if(x > fence, fence, x) ORDER BY feature) AS capped,
           (count(*) FILTER (x > fence))::INT AS n_capped
    FROM {{long_tailed_cells}} GROUP BY parcelid
)
