SELECT species, count(*) AS samples,
       IF(min(x) < max(x), IF(min(y) < max(y), regr_slope(y, x), 0), NULL) AS slope,
       avg(y) - slope * avg(x) AS intercept,
       IF(min(x) < max(x) AND min(y) < max(y), corr(y, x) ** 2, NULL) AS r_squared
FROM (SELECT species, depth_m AS x, shannon_diversity AS y FROM first_samples JOIN diversities USING (sample_id))
WHERE species IS NOT NULL AND x IS NOT NULL
GROUP BY species
HAVING count(*) >= 10
