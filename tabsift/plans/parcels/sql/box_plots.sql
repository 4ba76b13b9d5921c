-- The box plot of each group of `cells (box, x)`.
WITH quartiles AS (
    SELECT box, count(*) AS n_values, quantile_cont(x, 0.25) AS q1,
           quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3
    FROM cells GROUP BY box
),
whiskers AS (
    SELECT box, n_values, q1, median, q3,
           least(q1, min(x) FILTER (x >= q1 - 1.5 * (q3 - q1))) AS whisker_low,
           greatest(q3, max(x) FILTER (x <= q3 + 1.5 * (q3 - q1))) AS whisker_high
    FROM cells JOIN quartiles USING (box) GROUP BY box, n_values, q1, median, q3
)
SELECT whiskers.*, count(*) FILTER (x < whisker_low) AS n_below,
       count(*) FILTER (x > whisker_high) AS n_above
FROM cells JOIN whiskers USING (box) GROUP BY ALL
