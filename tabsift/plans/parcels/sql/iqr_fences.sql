WITH cells AS {{parcel_measurements}},
quartiles AS (
    SELECT feature, unnest([1.5, 3]::DOUBLE[]) AS k,
           quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.75) AS q3
    FROM cells GROUP BY feature
),
fences AS (
    SELECT *, q1 - k * (q3 - q1) AS lower_fence, q3 + k * (q3 - q1) AS upper_fence FROM quartiles
)
SELECT fences.*, count(*) FILTER (x < lower_fence) AS n_below,
       count(*) FILTER (x > upper_fence) AS n_above
FROM fences JOIN cells USING (feature) GROUP BY ALL
