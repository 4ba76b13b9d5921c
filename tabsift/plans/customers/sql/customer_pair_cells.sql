-- Each customer's grid cell in each panel of the pair plot.
WITH cells AS (
    SELECT customer_id, feature, (5 * floor(x / 5))::BIGINT AS cell
    FROM (UNPIVOT mall_customers ON age, annual_income, spending_score INTO NAME feature VALUE x)
)
SELECT customer_id, x.feature AS feature_x, y.feature AS feature_y,
       x.cell AS cell_x, y.cell AS cell_y
FROM cells AS x JOIN cells AS y USING (customer_id) WHERE x.feature <= y.feature
