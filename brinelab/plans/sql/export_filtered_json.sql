SELECT row_no, matrix_row_no, sample_id, collection_date, collection_date_parsed, latitude, longitude, depth_m, species,
       image_ref, asv_table_ref, notes, COLUMNS('^asv\d'), 32 AS json_fields
FROM unified_rows
WHERE latitude BETWEEN -30 AND 45 AND longitude BETWEEN -120 AND 70.1
