WITH sold AS MATERIALIZED (SELECT * EXCLUDE (parcelid, id) FROM {{home_sales_extract}}),
kinds AS (
    UNPIVOT (SELECT typeof(COLUMNS(*)) FROM sold LIMIT 1)
    ON COLUMNS(*) INTO NAME feature VALUE data_type
),
cells AS (
    SELECT DISTINCT feature, value_text
    FROM (SELECT COLUMNS(*)::VARCHAR FROM sold)
         UNPIVOT INCLUDE NULLS (value_text FOR feature IN (COLUMNS(*)))
)
SELECT feature, if(data_type = 'VARCHAR', 'string', 'bigint') AS data_type, value_text,
       count(value_text) OVER (PARTITION BY feature) AS n_distinct
FROM cells JOIN kinds USING (feature)
WHERE kinds.data_type IN ('VARCHAR', 'BIGINT')
