SELECT sample_id, unnest(['sample_id', 'species', 'collection_date', 'latitude', 'longitude', 'depth_m']) AS property,
       unnest([sample_id, species, collection_date, NULL, NULL, NULL]) AS text_value,
       unnest([NULL, NULL, NULL, latitude, longitude, depth_m]) AS number_value
FROM first_samples
