SELECT coalesce(list(DISTINCT species ORDER BY species) FILTER (species IS NOT NULL), []) AS species_options,
       trunc(min(depth_m)) AS depth_min, trunc(max(depth_m)) AS depth_max,
       min(collection_date_parsed)::DATE AS date_min, max(collection_date_parsed)::DATE AS date_max,
       min(latitude) AS lat_min, max(latitude) AS lat_max, min(longitude) AS lon_min, max(longitude) AS lon_max
FROM valid_samples
