SELECT n_missing, missing_percent, count(*) AS n_rows FROM {{nulls_by_row}} GROUP BY ALL
