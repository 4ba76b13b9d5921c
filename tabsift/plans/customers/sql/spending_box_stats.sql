WITH labelled AS (
    SELECT unnest([('is_male', is_male::VARCHAR), ('age_bin', age_bin)]) AS box,
           spending_score::DOUBLE AS x
    FROM {{flagged_customers}} JOIN {{cut_bins}} USING (customer_id)
),
cells AS (SELECT * FROM labelled WHERE box[2] IS NOT NULL AND x IS NOT NULL)
SELECT box[1] AS grouped_by, box[2] AS group_label, * EXCLUDE (box) FROM {{box_plots}}
