WITH exposures AS (
    SELECT var_name, sample_id, shannon_diversity AS shannon, asv_count AS richness, avg(cell_value) AS x
    FROM first_samples JOIN diversities USING (sample_id)
    JOIN grid_values ON cell_y = floor(8 * latitude) AND cell_x = floor(8 * longitude)
    WHERE cell_value IS NOT NULL AND (step_time IS NULL OR strftime(step_time, '%Y-%m') = collection_month)
    GROUP BY ALL
)
SELECT var_name, count(x) AS samples, avg(x) AS env_mean,
       IF(min(x) < max(x) AND min(shannon) < max(shannon), corr(x, shannon), NULL) AS shannon_r,
       IF(min(x) < max(x) AND min(richness) < max(richness), corr(x, richness), NULL) AS richness_r
FROM (SELECT DISTINCT var_name FROM env_grid) LEFT JOIN exposures USING (var_name)
GROUP BY var_name
