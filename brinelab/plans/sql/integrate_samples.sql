SELECT row_no, matrix_row_no, sample_id, collection_date, collection_date_parsed, latitude, longitude, depth_m, species,
       image_ref, asv_table_ref, notes, COLUMNS('^asv\d'), has_asv,
       IF(image_ref IS NULL, NULL, 'thumbnails/' || image_name) AS thumbnail_path,
       coalesce(image_name IN (SELECT file_name FROM readable_images), false) AS image_available
FROM unified_rows
