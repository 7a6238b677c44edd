SELECT (SELECT count(*) FROM samples_raw) AS total_rows,
       (SELECT count(*) FROM valid_samples) AS valid_rows,
       (SELECT count(*) FROM judged_samples WHERE NOT is_valid) AS invalid_rows,
       (SELECT count(*) FROM valid_samples) AS table_rows,
       count(DISTINCT sample_id) FILTER (has_asv) AS shared_ids,
       count(*) AS unified_rows,
       count(file_name) AS images_available,
       (SELECT count(*) FROM readable_images) AS thumbnails
FROM unified_rows LEFT JOIN readable_images ON file_name = image_name
