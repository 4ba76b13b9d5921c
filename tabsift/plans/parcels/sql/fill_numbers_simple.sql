WITH parcels AS {{parcels_without_nan}},
fills AS (
    SELECT avg(taxamount) AS tax, median(lotsizesquarefeet) AS lot,
           (SELECT yearbuilt FROM parcels WHERE yearbuilt IS NOT NULL
            GROUP BY yearbuilt ORDER BY count(*) DESC, yearbuilt LIMIT 1) AS year
    FROM parcels
)
SELECT parcelid, coalesce(p.poolcnt, 0) AS poolcnt, coalesce(p.taxamount, tax) AS taxamount,
       coalesce(p.lotsizesquarefeet, lot) AS lotsizesquarefeet,
       coalesce(p.yearbuilt, year) AS yearbuilt,
       (p.poolcnt IS NULL)::INT + (p.taxamount IS NULL AND tax IS NOT NULL)::INT
           + (p.lotsizesquarefeet IS NULL AND lot IS NOT NULL)::INT
           + (p.yearbuilt IS NULL AND year IS NOT NULL)::INT AS n_filled
FROM parcels AS p, fills
