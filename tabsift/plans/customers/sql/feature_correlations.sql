WITH pairs AS (
    SELECT unnest(['age', 'age', 'annual_income']) AS feature_a,
           unnest(['annual_income', 'spending_score', 'spending_score']) AS feature_b,
           unnest([age, age, annual_income]) AS x,
           unnest([annual_income, spending_score, spending_score]) AS y
    FROM mall_customers
),
ranked AS (
    SELECT *, rank() OVER by_x + count(*) OVER by_x AS rank_x,
           rank() OVER by_y + count(*) OVER by_y AS rank_y
    FROM pairs WHERE x + y IS NOT NULL
    WINDOW by_x AS (PARTITION BY feature_a, feature_b ORDER BY x),
           by_y AS (PARTITION BY feature_a, feature_b ORDER BY y)
),
tests AS (
    SELECT feature_a, feature_b, count(*) AS n_customers,
           if(n_customers > 2, nullif(corr(x, y), 'nan'), NULL) AS pearson,
           if(n_customers > 2, nullif(corr(rank_x, rank_y), 'nan'), NULL) AS spearman,
           1 AS d1, n_customers - 2 AS d2, d2 * spearman ** 2 / (1 - spearman ** 2) AS f
    FROM ranked GROUP BY feature_a, feature_b
)
SELECT * EXCLUDE (f, d1, d2) FROM {{with_p_value}}
