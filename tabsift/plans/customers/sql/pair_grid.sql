SELECT feature_x, feature_y, income_bin, cell_x, cell_y, count(*) AS n_customers
FROM {{customer_pair_cells}} JOIN {{cut_bins}} USING (customer_id)
WHERE income_bin IS NOT NULL GROUP BY ALL
