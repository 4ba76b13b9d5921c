-- Compares all pairs, which suits small tables only.
WITH points AS (
    SELECT customer_id AS id, spending_score AS x, annual_income AS y
    FROM mall_customers WHERE x + y IS NOT NULL
),
nearest AS (
    SELECT a.id, min(((a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y), b.id)) AS found
    FROM points AS a JOIN points AS b ON a.id != b.id GROUP BY a.id
)
SELECT id AS customer_id, 1 AS neighbor_rank, id AS neighbor_id, 0::DOUBLE AS distance FROM points
UNION ALL
SELECT id, 2, found[2], sqrt(found[1]) FROM nearest
