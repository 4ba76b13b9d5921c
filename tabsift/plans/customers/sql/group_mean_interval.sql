SELECT is_male, count(*) AS n_customers, avg(spending_score) AS mean_score,
       mean_score - 1.959963984540054 * stddev_samp(spending_score) / sqrt(count(*)) AS ci_low,
       mean_score + 1.959963984540054 * stddev_samp(spending_score) / sqrt(count(*)) AS ci_high
FROM {{flagged_customers}} WHERE spending_score IS NOT NULL GROUP BY is_male
