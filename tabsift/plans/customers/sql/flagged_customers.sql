-- The customers with their gender flag.
SELECT *, (gender IS NOT DISTINCT FROM 'Male')::INT AS is_male FROM mall_customers
