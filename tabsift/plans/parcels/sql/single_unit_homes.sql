WITH judged AS (
    SELECT parcelid, propertylandusetypeid, unitcnt, bedroomcnt, bathroomcnt,
           calculatedfinishedsquarefeet, propertylandusedesc,
           [bedroomcnt BETWEEN 1 AND 8, bathroomcnt BETWEEN 1 AND 8,
            calculatedfinishedsquarefeet BETWEEN 200 AND 10000] AS fits
    FROM {{parcels_without_nan}} LEFT JOIN propertylandusetype USING (propertylandusetypeid)
    WHERE coalesce(unitcnt, 1) = 1 AND coalesce(propertylandusedesc, '') NOT IN (
        'Two dwellings', 'Three dwellings', 'Four dwellings', 'Shop with dwelling', 'Unbuilt lot',
        'Shared grounds', 'Boat berth'
    )
)
SELECT * EXCLUDE (fits),
       CASE WHEN unitcnt = 1 THEN 'unit count'
            WHEN list_contains(fits, false) THEN NULL
            WHEN propertylandusedesc IN (
                'Single Family Residential', 'Presumed Single Family Residential',
                'Flat in shared building', 'Managed estate home', 'Movable home'
            ) THEN 'land use'
            WHEN list_count(fits) = 3 THEN 'rooms and area' END AS evidence
FROM judged WHERE evidence IS NOT NULL
