WITH parcel AS MATERIALIZED {{parcels_without_nan}},
latest AS (
    SELECT * FROM {{dated_sales}}
    QUALIFY day = max(day) OVER (PARTITION BY parcelid)
)
SELECT parcel.*, latest.logerror, latest.day AS transactiondate,
       airconditioningdesc, architecturalstyledesc, buildingclassdesc, heatingorsystemdesc,
       propertylandusedesc, storydesc, typeconstructiondesc
FROM parcel
JOIN latest USING (parcelid)
LEFT JOIN airconditioningtype USING (airconditioningtypeid)
LEFT JOIN architecturalstyletype USING (architecturalstyletypeid)
LEFT JOIN buildingclasstype USING (buildingclasstypeid)
LEFT JOIN heatingorsystemtype USING (heatingorsystemtypeid)
LEFT JOIN propertylandusetype USING (propertylandusetypeid)
LEFT JOIN storytype USING (storytypeid)
LEFT JOIN typeconstructiontype USING (typeconstructiontypeid)
WHERE propertylandusedesc = 'Single Family Residential'
  AND year(latest.day) <= 2017
  AND latitude + longitude IS NOT NULL
