WITH sales AS MATERIALIZED (SELECT row_number() OVER () AS line, * FROM {{home_sales_extract}}),
types AS (
    UNPIVOT (SELECT DISTINCT lower(typeof(COLUMNS(* EXCLUDE (line)))) FROM sales)
    ON COLUMNS(*) INTO NAME feature VALUE kind
),
cells AS (
    SELECT line, feature, cell, replace(kind, 'varchar', 'string') AS data_type,
           CASE WHEN kind IN ('bigint', 'double') THEN cell::DOUBLE END AS number
    FROM (SELECT line, COLUMNS(* EXCLUDE (line))::VARCHAR FROM sales)
         UNPIVOT INCLUDE NULLS (cell FOR feature IN (COLUMNS(* EXCLUDE (line))))
    JOIN types USING (feature)
),
profile AS (
    SELECT feature, data_type, count(*) AS n_rows, count(*) - count(cell) AS n_missing,
           n_missing / n_rows AS missing_fraction,
           count(DISTINCT if(number = 0, '0', cell)) AS n_distinct,
           avg(number) AS mean, stddev_samp(number) AS std, min(number) AS min_value,
           quantile_cont(number, 0.25) AS q1, quantile_cont(number, 0.5) AS median,
           quantile_cont(number, 0.75) AS q3, max(number) AS max_value,
           max_value - min_value AS value_range, 5 * n_missing < n_rows AS kept
    FROM cells GROUP BY feature, data_type
),
full_enough AS (
    SELECT line FROM cells JOIN profile USING (feature) WHERE kept
    GROUP BY ALL HAVING count(cell) >= floor(0.8 * count(*))
)
SELECT *, (SELECT count(*) FROM full_enough) AS n_rows_kept FROM profile
