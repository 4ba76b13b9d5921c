SELECT regionidzip, count(*) AS n_parcels,
       avg(calculatedfinishedsquarefeet) AS calculatedfinishedsquarefeet_mean,
       min(calculatedfinishedsquarefeet) AS calculatedfinishedsquarefeet_min,
       max(calculatedfinishedsquarefeet) AS calculatedfinishedsquarefeet_max,
       avg(taxvaluedollarcnt) AS taxvaluedollarcnt_mean,
       min(taxvaluedollarcnt) AS taxvaluedollarcnt_min,
       max(taxvaluedollarcnt) AS taxvaluedollarcnt_max,
       avg(yearbuilt) AS yearbuilt_mean, min(yearbuilt) AS yearbuilt_min,
       max(yearbuilt) AS yearbuilt_max
FROM {{parcels_without_nan}} WHERE regionidzip IS NOT NULL GROUP BY regionidzip
