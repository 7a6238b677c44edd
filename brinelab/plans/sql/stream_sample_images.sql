SELECT row_no, sample_id, image_name, file_name IS NOT NULL AS image_found,
       IF(image_found, greatest(received_at, modified_at), NULL) AS available_at,
       (epoch_us(available_at) - epoch_us(received_at)) // 1000000 AS wait_seconds
FROM valid_samples LEFT JOIN image_files ON file_name = image_name
WHERE image_ref IS NOT NULL
