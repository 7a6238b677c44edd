SELECT row_no, matrix_row_no, sample_id, collection_date, collection_date_parsed, latitude, longitude, depth_m, species,
       image_ref, asv_table_ref, notes, COLUMNS('^asv\d')
FROM unified_rows
WHERE depth_m BETWEEN 10 AND 200 AND collection_date_parsed BETWEEN '2022-03-01' AND '2024-05-31'
