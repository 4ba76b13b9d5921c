WITH scores AS (
    SELECT is_male, spending_score::DOUBLE AS x FROM {{flagged_customers}} WHERE x IS NOT NULL
),
shapes AS (
    SELECT is_male, stddev_samp(x) * count(*) ** -0.2 AS h, min(x) - 2 * h AS low,
           max(x) + 2 * h AS high, unnest(range(100)) AS i
    FROM scores GROUP BY is_male HAVING min(x) < max(x)
),
curves AS (
    SELECT is_male, i::INT AS grid_index, low + i * (high - low) / 99 AS grid_value, h AS bandwidth,
           avg(exp(-0.5 * ((low + i * (high - low) / 99 - x) / h) ** 2) / (h * sqrt(2 * pi())))
               AS height
    FROM shapes JOIN scores USING (is_male) GROUP BY ALL
)
SELECT * EXCLUDE (height), if(height < 1e-12, 0, height) AS density FROM curves
