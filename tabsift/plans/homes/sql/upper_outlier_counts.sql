WITH cells AS (
    UNPIVOT (
        SELECT * EXCLUDE (parcelid, county_by_fips, logerror, county_zoning_code, transaction_date)
        FROM {{home_sales_clean}}
    ) ON COLUMNS(*) INTO NAME feature VALUE x
),
fences AS (
    SELECT feature, quantile_cont(x, [0.25, 0.75]) AS q, q[2] + 1.5 * (q[2] - q[1]) AS upper_fence
    FROM cells GROUP BY feature
)
SELECT feature, upper_fence, count(*) AS n_outliers,
       (row_number() OVER (ORDER BY count(*) DESC, feature))::INT AS outlier_rank
FROM cells JOIN fences USING (feature)
WHERE x > upper_fence GROUP BY feature, upper_fence
