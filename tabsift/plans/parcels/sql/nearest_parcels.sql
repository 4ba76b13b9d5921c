-- Compares all pairs, which suits small tables only.
WITH points AS {{located_parcels}},
nearest AS (
    SELECT a.id, min((a.id != b.id, (a.x - b.x) ** 2 + (a.y - b.y) ** 2, b.id), 4) AS found
    FROM points AS a, points AS b GROUP BY a.id
)
SELECT id AS parcelid, rank::INT AS neighbor_rank, found[rank][3] AS neighbor_id,
       sqrt(found[rank][2]) AS distance
FROM (SELECT *, generate_subscripts(found, 1) AS rank FROM nearest)
