WITH sales AS MATERIALIZED (SELECT row_number() OVER () AS line, * FROM {{home_sales_extract}}),
cells AS (
    UNPIVOT (SELECT line, COLUMNS(* EXCLUDE (line)) IS NOT NULL FROM sales)
    ON COLUMNS(* EXCLUDE (line)) INTO NAME feature VALUE present
),
dense AS (SELECT feature FROM cells GROUP BY ALL HAVING 5 * count_if(NOT present) <= count(*)),
full_enough AS (
    SELECT line FROM cells SEMI JOIN dense USING (feature)
    GROUP BY ALL HAVING count_if(present) >= floor(0.8 * count(*))
)
SELECT parcelid, bathroomcnt AS bathroom_count, bedroomcnt AS bedroom_count,
       calculatedfinishedsquarefeet AS living_sq_feet,
       CASE fips WHEN 6037 THEN 'LA County' WHEN 6059 THEN 'Orange County'
                 WHEN 6111 THEN 'Ventura County' ELSE fips::BIGINT::VARCHAR END AS county_by_fips,
       landtaxvaluedollarcnt AS land_assessed_value, latitude, logerror, longitude,
       lotsizesquarefeet AS property_sq_feet, propertycountylandusecode AS county_zoning_code,
       rawcensustractandblock AS blockgroup_assignment,
       structuretaxvaluedollarcnt AS home_assessed_value, taxamount,
       taxvaluedollarcnt AS home_value, transactiondate AS transaction_date,
       yearbuilt AS year_built
FROM sales SEMI JOIN full_enough USING (line)
WHERE calculatedfinishedsquarefeet >= 50
