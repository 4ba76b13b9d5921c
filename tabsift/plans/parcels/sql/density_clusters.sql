-- Density clusters of `points (eps, id, x, y)` from all close pairs, which suits small tables only.
WITH RECURSIVE near AS MATERIALIZED (
    SELECT a.eps, a.id, b.id AS other
    FROM points AS a JOIN points AS b ON b.x BETWEEN a.x - a.eps AND a.x + a.eps
    WHERE a.eps - b.eps = 0 AND (a.x - b.x) ** 2 + (a.y - b.y) ** 2 <= a.eps ** 2
),
core AS MATERIALIZED (SELECT eps, id FROM near GROUP BY ALL HAVING count(*) >= 4),
links AS MATERIALIZED (FROM near SEMI JOIN core USING (eps, id)),
roots(eps, id, root) USING KEY (eps, id) AS (
    SELECT eps, id, id FROM core
    UNION ALL
    SELECT links.eps, links.id, min(roots.root)
    FROM roots
    JOIN links ON (links.eps, links.other) = (roots.eps, roots.id)
    JOIN recurring.roots AS known ON (known.eps, known.id) = (links.eps, links.id)
    WHERE roots.root < known.root GROUP BY ALL
),
clusters AS (
    SELECT eps, id AS other, dense_rank() OVER (PARTITION BY eps ORDER BY root) - 1 AS number
    FROM roots
)
SELECT id, eps, coalesce(min(number), -1) AS cluster_id,
       CASE WHEN count(*) >= 4 THEN 'core' WHEN count(number) > 0 THEN 'border' ELSE 'noise' END
           AS point_kind
FROM near LEFT JOIN clusters USING (eps, other) GROUP BY id, eps
