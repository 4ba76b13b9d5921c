WITH sales AS MATERIALIZED (
    SELECT row_number() OVER () AS line, * FROM {{home_transactions_extract}}
),
cells AS (
    UNPIVOT (SELECT line, COLUMNS(* EXCLUDE (line)) IS NOT NULL FROM sales)
    ON COLUMNS(* EXCLUDE (line)) INTO NAME feature VALUE present
),
dense AS (
    SELECT feature FROM cells GROUP BY ALL HAVING count_if(present) >= round_even(count(*) / 2, 0)
),
full_enough AS (
    SELECT line FROM cells SEMI JOIN dense USING (feature)
    GROUP BY ALL HAVING count_if(present) >= round_even(3 * count(*) / 4, 0)
),
numbers AS (
    UNPIVOT (
        SELECT COLUMNS(* EXCLUDE (line, parcelid, propertycountylandusecode, propertyzoningdesc,
                                  taxdelinquencyflag, transactiondate))::DOUBLE
        FROM sales SEMI JOIN full_enough USING (line)
    ) ON COLUMNS(*) INTO NAME feature VALUE x
),
fences AS (
    SELECT feature, quantile_cont(x, [0.25, 0.75]) AS q, q[2] + 1.5 * (q[2] - q[1]) AS upper_fence
    FROM numbers SEMI JOIN dense USING (feature) GROUP BY feature
),
scored AS (
    SELECT feature, upper_fence, CASE WHEN x > upper_fence THEN x - upper_fence END AS excess
    FROM numbers JOIN fences USING (feature)
)
SELECT feature, upper_fence, count(excess) AS n_outliers, avg(excess) AS mean_excess,
       stddev_samp(excess) AS std_excess, min(excess) AS min_excess,
       quantile_cont(excess, 0.25) AS q1_excess, quantile_cont(excess, 0.5) AS median_excess,
       quantile_cont(excess, 0.75) AS q3_excess, max(excess) AS max_excess
FROM scored GROUP BY ALL
