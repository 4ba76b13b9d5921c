WITH RECURSIVE passes AS (
    SELECT 1 AS pass, parcelid,
           [bathroomcnt, calculatedfinishedsquarefeet, lotsizesquarefeet, taxvaluedollarcnt] AS x
    FROM {{parcels_without_nan}}
    UNION ALL
    SELECT pass + 1, parcelid, x
    FROM (SELECT *, quantile_cont(x[pass], [0.25, 0.75]) OVER () AS q FROM passes WHERE pass <= 4)
    WHERE x[pass] > q[1] - 1.5 * (q[2] - q[1]) AND x[pass] < q[2] + 1.5 * (q[2] - q[1])
)
SELECT parcelid, x[1] AS bathroomcnt, x[2] AS calculatedfinishedsquarefeet,
       x[3] AS lotsizesquarefeet, x[4] AS taxvaluedollarcnt
FROM passes WHERE pass = 5
