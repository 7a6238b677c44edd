SELECT sample_id, collection_date_parsed, latitude, longitude, depth_m, species, row_no,
       coalesce(sample_id IN (SELECT sample_id FROM panel_counts), false) AS has_asv,
       file_name IS NOT NULL AS image_available, 'thumbnails/' || file_name AS display_path
FROM first_samples LEFT JOIN readable_images ON file_name = image_name
