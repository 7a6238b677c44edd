SELECT row_no, matrix_row_no, sample_id, collection_date, collection_date_parsed, latitude, longitude, depth_m, species,
       image_ref, asv_table_ref, notes, COLUMNS('^asv\d'), has_asv,
       IF(image_ref IS NULL, NULL, 'thumbnails/' || image_name) AS thumbnail_path,
       file_name IS NOT NULL AS image_available,
       CASE WHEN greatest(received_at, modified_at) >= '2024-01-01' THEN 3 WHEN has_asv THEN 2 ELSE 1 END AS changed_in
FROM unified_rows
LEFT JOIN (SELECT file_name, modified_at FROM image_files SEMI JOIN readable_images USING (file_name))
       ON file_name = image_name AND image_ref IS NOT NULL
