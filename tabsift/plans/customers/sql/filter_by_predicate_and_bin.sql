SELECT customer_id, age, annual_income, spending_score, '(0, 40]' AS age_bin
FROM mall_customers WHERE gender = 'Male' AND age BETWEEN 1 AND 40
