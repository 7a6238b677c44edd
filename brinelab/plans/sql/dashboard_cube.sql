SELECT grouping(species, collection_month, depth_band)::INTEGER AS rolled_up, species, collection_month, depth_band,
       count(*) AS samples, count(DISTINCT sample_id) AS sample_ids, avg(depth_m) AS depth_mean,
       avg(shannon_diversity) AS shannon_mean
FROM (SELECT *, floor(depth_m / 100) * 100 AS depth_band FROM valid_samples) LEFT JOIN diversities USING (sample_id)
GROUP BY CUBE (species, collection_month, depth_band)
HAVING count(*) > 0
