WITH points AS (SELECT 500 AS eps, * FROM {{located_parcels}})
SELECT id AS parcelid, cluster_id, point_kind FROM {{density_clusters}}
