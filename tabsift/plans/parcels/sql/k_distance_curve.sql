-- Compares all pairs, which suits small tables only.
WITH points AS {{located_parcels}},
nearest AS (
    SELECT sqrt(min((a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y))) AS distance
    FROM points AS a JOIN points AS b ON a.id != b.id GROUP BY a.id
)
SELECT row_number() OVER (ORDER BY distance) - 1 AS curve_position, distance FROM nearest
