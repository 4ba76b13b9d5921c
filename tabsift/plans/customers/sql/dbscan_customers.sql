WITH points AS (
    SELECT unnest([5, 6]) AS eps, customer_id AS id, spending_score AS x, annual_income AS y
    FROM mall_customers WHERE x + y IS NOT NULL
)
SELECT id AS customer_id, eps, cluster_id, point_kind FROM {{density_clusters}}
