-- The histogram of `cells (feature, x)` with the numbers of bins in `sizes (feature, n_bins)`.
WITH ends AS (
    SELECT feature, n_bins, if(min(x) = max(x), 0.5, 0) AS margin,
           min(x) - margin AS low, max(x) + margin AS high
    FROM cells JOIN sizes USING (feature) GROUP BY feature, n_bins
),
bins AS (
    SELECT feature, i::INT AS bin_index, low + i * ((high - low) / n_bins) AS lower_edge,
           if(i = n_bins - 1, high, low + (i + 1) * ((high - low) / n_bins)) AS upper_edge
    FROM (SELECT *, unnest(range(n_bins)) AS i FROM ends)
),
counts AS (
    SELECT bins.feature, bin_index, count(*) AS n
    FROM cells ASOF JOIN bins ON cells.feature = bins.feature AND x >= lower_edge GROUP BY ALL
)
SELECT bins.*, coalesce(n, 0) AS n_values FROM bins LEFT JOIN counts USING (feature, bin_index)
