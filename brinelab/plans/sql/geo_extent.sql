SELECT count(*) AS samples, min(latitude) AS lat_min, max(latitude) AS lat_max, lat_max - lat_min AS lat_spread,
       min(longitude) AS lon_min, max(longitude) AS lon_max, lon_max - lon_min AS lon_spread
FROM valid_samples
