WITH answers AS MATERIALIZED (
    SELECT row_number() OVER () AS line,
           * REPLACE (if(isnan(age), NULL, age) AS age,
                      if(isnan(convertedcomp), NULL, convertedcomp) AS convertedcomp)
    FROM developer_survey
),
texts AS (
    SELECT line, feature, cell, replace(lower(column_type), 'varchar', 'string') AS data_type
    FROM (SELECT line, COLUMNS(* EXCLUDE (line))::VARCHAR FROM answers)
         UNPIVOT INCLUDE NULLS (cell FOR feature IN (COLUMNS(* EXCLUDE (line))))
    JOIN (DESCRIBE developer_survey) ON column_name = feature
),
numbers AS (SELECT feature, try_cast(cell AS DOUBLE) AS x FROM texts WHERE data_type = 'double'),
cells AS (SELECT * FROM numbers WHERE x IS NOT NULL)
SELECT 'info' AS section, feature, data_type AS item, count(cell)::DOUBLE AS figure
FROM texts GROUP BY ALL
UNION ALL
SELECT 'describe', feature, unnest(['mean', 'std', 'min', '25%', '50%', '75%', 'max']),
       unnest([avg(x), stddev_samp(x)] || quantile_cont(x, [0, 0.25, 0.5, 0.75, 1]))
FROM numbers GROUP BY feature
UNION ALL
SELECT 'values', feature, cell, count(*) FROM texts
WHERE data_type = 'string' AND cell IS NOT NULL GROUP BY ALL
UNION ALL
SELECT 'bins', feature, bin_index::VARCHAR, n_values FROM {{right_closed_bins}}
UNION ALL
SELECT 'column_nulls', feature, unnest(['count', 'percent']),
       unnest([count(*) - count(cell), 100 * (count(*) - count(cell)) / count(*)])
FROM texts GROUP BY feature
UNION ALL
SELECT 'row_nulls', '*', gaps::VARCHAR, count(*)
FROM (SELECT count(*) - count(cell) AS gaps FROM texts GROUP BY line) GROUP BY ALL
