WITH cells AS (
    SELECT 'logerror' AS feature, logerror AS x FROM predictions_2017 WHERE NOT isnan(logerror)
),
widths AS (
    SELECT feature, max(x) - min(x) AS span, span / (log2(count(*)) + 1) AS sturges,
           2 * (quantile_cont(x, 0.75) - quantile_cont(x, 0.25)) / count(*) ** (1 / 3) AS from_iqr
    FROM cells GROUP BY feature
),
sizes AS (
    SELECT feature, if(span = 0, 1, ceil(span / least(sturges, nullif(from_iqr, 0))))::INT AS n_bins
    FROM widths
)
SELECT * EXCLUDE (feature) FROM {{left_closed_bins}}
