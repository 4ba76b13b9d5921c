WITH cells AS (
    SELECT parcelid, unnest(range(6)) AS position,
           unnest([propertycountylandusecode, propertyzoningdesc]) AS text,
           unnest([NULL, NULL, regionidcity, regionidneighborhood, regionidzip]) AS code,
           unnest([NULL, NULL, NULL, NULL, NULL, censustractandblock]) AS number
    FROM {{parcels_without_nan}}
),
hot AS (
    SELECT parcelid, dense_rank() OVER (ORDER BY position, text, code, number) - 1 AS indicator,
           dense_rank() OVER (PARTITION BY position ORDER BY text, code, number) = 1 AS is_first,
           dense_rank() OVER (ORDER BY position) AS n_dropped
    FROM cells WHERE text IS NOT NULL OR code IS NOT NULL OR number IS NOT NULL
)
SELECT parcelid, (SELECT count(DISTINCT indicator) FROM hot) AS n_indicators,
       coalesce(list(indicator ORDER BY indicator) FILTER (indicator >= 0), []) AS hot_indices,
       coalesce(list(indicator - n_dropped ORDER BY indicator) FILTER (NOT is_first), [])
           AS reduced_indices
FROM properties_2017 LEFT JOIN hot USING (parcelid) GROUP BY parcelid
