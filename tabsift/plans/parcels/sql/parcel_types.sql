-- The type of every column of the tax roll.
SELECT column_name AS feature, replace(lower(column_type), 'varchar', 'string') AS data_type
FROM (DESCRIBE properties_2017)
