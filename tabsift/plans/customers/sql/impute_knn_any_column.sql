-- Compares every gap with every donor, which suits small tables only.
WITH customers AS (
    SELECT customer_id, [age, annual_income, spending_score]::DOUBLE[] AS x FROM mall_customers
),
cells AS (SELECT *, unnest([1, 2, 3]) AS i FROM customers),
offers AS (
    SELECT gap.customer_id, i, donor.x[i] AS given,
           list_avg([(gap.x[j] - donor.x[j]) ** 2 FOR j IN [1, 2, 3]]) AS distance
    FROM cells AS gap JOIN cells AS donor USING (i)
    WHERE gap.x[i] IS NULL AND given IS NOT NULL AND distance IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY gap.customer_id, i ORDER BY distance, donor.customer_id
    ) <= 3
),
fills AS (SELECT customer_id, i, avg(given) AS fill FROM offers GROUP BY ALL),
means AS (SELECT i, avg(x[i]) AS mean FROM cells GROUP BY i),
filled AS (
    SELECT customer_id, list(coalesce(x[i], fill, mean) ORDER BY i) AS y, 3 - count(x[i]) AS gaps
    FROM cells LEFT JOIN fills USING (customer_id, i) JOIN means USING (i) GROUP BY customer_id
)
SELECT customer_id, y[1] AS age, y[2] AS annual_income, y[3] AS spending_score,
       gaps::INT AS n_missing
FROM filled
