WITH placed AS (
    SELECT species, depth_m, zoom_level, floor(latitude / side)::INTEGER AS tile_y,
           floor(longitude / side)::INTEGER AS tile_x,
           count(species) OVER (PARTITION BY zoom_level, tile_y, tile_x, species) AS frequency
    FROM (SELECT *, unnest([1, 2, 3]) AS zoom_level, unnest([8, 1, 0.125]) AS side FROM valid_samples)
)
SELECT zoom_level, tile_y, tile_x, count(*) AS samples, count(DISTINCT species) AS species_count,
       first(species ORDER BY frequency DESC, species) AS top_species, avg(depth_m) AS depth_mean
FROM placed
GROUP BY ALL
