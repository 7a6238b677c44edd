SELECT sample_id, collection_date_parsed, latitude, longitude, depth_m, species, row_no, received_at,
       count(*) OVER (PARTITION BY sample_id) AS row_count, row_count > 1 AS duplicate_id
FROM valid_samples
QUALIFY row_number() OVER (PARTITION BY sample_id ORDER BY received_at DESC, row_no DESC) = 1
