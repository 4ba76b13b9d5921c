SELECT customer_id,
       CASE WHEN age BETWEEN 1 AND 40 THEN '(0, 40]'
            WHEN age BETWEEN 41 AND 80 THEN '(40, 80]' END AS age_bin,
       CASE WHEN age BETWEEN 1 AND 30 THEN '(0, 30]'
            WHEN age BETWEEN 31 AND 40 THEN '(30, 40]'
            WHEN age BETWEEN 41 AND 80 THEN '(40, 80]' END AS age_band,
       CASE WHEN annual_income BETWEEN 1 AND 40 THEN '(0, 40]'
            WHEN annual_income BETWEEN 41 AND 70 THEN '(40, 70]'
            WHEN annual_income BETWEEN 71 AND 140 THEN '(70, 140]' END AS income_bin
FROM mall_customers
