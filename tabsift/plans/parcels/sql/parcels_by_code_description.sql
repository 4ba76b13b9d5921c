WITH codes(code_table, code, description) AS (
    SELECT 'airconditioningtype', * FROM airconditioningtype
    UNION ALL SELECT 'architecturalstyletype', * FROM architecturalstyletype
    UNION ALL SELECT 'buildingclasstype', * FROM buildingclasstype
    UNION ALL SELECT 'heatingorsystemtype', * FROM heatingorsystemtype
    UNION ALL SELECT 'propertylandusetype', * FROM propertylandusetype
    UNION ALL SELECT 'storytype', * FROM storytype
    UNION ALL SELECT 'typeconstructiontype', * FROM typeconstructiontype
),
used AS (
    SELECT feature[:-3] AS code_table, try_cast(cell AS BIGINT) AS code, count(*) AS n_parcels
    FROM {{parcel_cells}} WHERE feature IN (SELECT code_table || 'id' FROM codes) GROUP BY ALL
)
SELECT used.code_table, used.code, description, codes.code IS NOT NULL AS listed, n_parcels
FROM used LEFT JOIN codes USING (code_table, code)
