WITH taxes AS (SELECT parcelid, taxamount FROM {{parcels_without_nan}})
SELECT 'head' AS list_name, (row_number() OVER (ORDER BY parcelid))::INT AS list_position, *
FROM taxes QUALIFY list_position <= 5
UNION ALL
SELECT 'top', (row_number() OVER (ORDER BY taxamount DESC NULLS LAST, parcelid))::INT AS place, *
FROM taxes QUALIFY place <= 10
