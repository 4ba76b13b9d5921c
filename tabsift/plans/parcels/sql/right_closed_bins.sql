-- The counts of `cells (feature, x)` in ten bins that are closed on the right.
WITH ends AS (
    SELECT feature, min(x) = max(x) AS flat,
           if(flat, 0.001::DOUBLE * coalesce(nullif(abs(min(x)), 0), 1), 0) AS margin,
           min(x) - margin AS low, max(x) + margin AS high
    FROM cells GROUP BY feature
),
bins AS (
    SELECT feature, flat, i::INT AS bin_index,
           if(i = 0 AND NOT flat, low - 0.001::DOUBLE * (high - low), low + i * ((high - low) / 10))
               AS lower_edge,
           if(i = 9, high, low + (i + 1) * ((high - low) / 10)) AS upper_edge
    FROM (SELECT *, unnest(range(10)) AS i FROM ends)
)
SELECT feature, bin_index, lower_edge, upper_edge,
       count(*) FILTER (if(flat, bin_index = 4, x > lower_edge AND x <= upper_edge)) AS n_values
FROM bins JOIN cells USING (feature) GROUP BY ALL
