WITH cells AS (
    UNPIVOT (SELECT COLUMNS(['age', 'annual_income', 'spending_score'])::DOUBLE FROM mall_customers)
    ON COLUMNS(*) INTO NAME feature VALUE x
),
sizes AS (SELECT DISTINCT feature, 10 AS n_bins FROM cells)
SELECT * FROM {{left_closed_bins}}
