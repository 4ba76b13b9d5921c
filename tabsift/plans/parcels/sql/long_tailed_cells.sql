-- Every cell of the attributes with long upper tails, beside its column's upper fence.
WITH cells AS (
    FROM (
        SELECT parcelid, bathroomcnt, calculatedfinishedsquarefeet, lotsizesquarefeet,
               taxvaluedollarcnt
        FROM {{parcels_without_nan}}
    ) UNPIVOT INCLUDE NULLS (x FOR feature IN (COLUMNS(* EXCLUDE (parcelid))))
),
quartiles AS (SELECT feature, quantile_cont(x, [0.25, 0.75]) AS q FROM cells GROUP BY feature)
SELECT parcelid, feature, x, q[2] + 1.5 * (q[2] - q[1]) AS fence
FROM cells JOIN quartiles USING (feature)
