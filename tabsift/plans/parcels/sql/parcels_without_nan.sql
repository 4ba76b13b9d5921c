-- The tax roll with NaN as null.
SELECT CASE WHEN typeof(COLUMNS(*)) != 'DOUBLE' OR NOT contains(COLUMNS(*)::VARCHAR, 'nan')
            THEN COLUMNS(*) END
FROM properties_2017
