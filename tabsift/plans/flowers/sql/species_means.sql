SELECT species, count(*) AS n_specimens,
       avg(if(isnan(sepal_length), NULL, sepal_length)) AS sepal_length_mean,
       avg(if(isnan(sepal_width), NULL, sepal_width)) AS sepal_width_mean,
       avg(if(isnan(petal_length), NULL, petal_length)) AS petal_length_mean,
       avg(if(isnan(petal_width), NULL, petal_width)) AS petal_width_mean
FROM flower_specimens WHERE species IS NOT NULL GROUP BY species
