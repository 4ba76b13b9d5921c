SELECT feature_x, feature_y, is_male, cell_x, cell_y, count(*) AS n_customers
FROM {{customer_pair_cells}} JOIN {{flagged_customers}} USING (customer_id) GROUP BY ALL
