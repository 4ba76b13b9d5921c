WITH cells AS (
    SELECT customer_id, unnest([1, 2, 3]) AS place,
           unnest(['gender', 'transportation', 'hair_color']) AS feature,
           unnest([gender, transportation, hair_color]) AS cell
    FROM mall_customers
),
categories AS (
    SELECT place, cell AS category, cell > min(cell) OVER (PARTITION BY place) AS after_first
    FROM cells WHERE cell IS NOT NULL GROUP BY place, cell
),
flags AS (
    SELECT *, (cell IS NOT DISTINCT FROM category)::INT AS hot
    FROM cells JOIN categories USING (place)
)
SELECT customer_id, list(hot ORDER BY place, category) AS indicators,
       coalesce(list(hot ORDER BY place, category) FILTER (after_first), []) AS reduced_indicators,
       coalesce(list(feature || '_' || cell ORDER BY place) FILTER (hot = 1), []) AS hot_columns
FROM flags GROUP BY customer_id
