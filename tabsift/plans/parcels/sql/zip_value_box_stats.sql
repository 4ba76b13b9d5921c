WITH cells AS (
    SELECT regionidzip AS box, taxvaluedollarcnt AS x FROM properties_2017
    WHERE regionidzip IS NOT NULL AND NOT isnan(taxvaluedollarcnt)
)
SELECT box AS regionidzip, * EXCLUDE (box) FROM {{box_plots}}
