SELECT age_band, is_male, (5 * floor(annual_income / 5))::BIGINT AS income_cell,
       (5 * floor(spending_score / 5))::BIGINT AS score_cell,
       count(*) AS n_customers, avg(age) AS mean_age
FROM {{flagged_customers}} JOIN {{cut_bins}} USING (customer_id)
WHERE age_band IS NOT NULL AND annual_income + spending_score IS NOT NULL GROUP BY ALL
