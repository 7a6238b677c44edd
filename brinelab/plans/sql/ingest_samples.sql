SELECT row_no, sample_id, collection_date, collection_date_parsed, latitude, longitude, depth_m, species,
       image_ref, asv_table_ref, notes, received_at, image_found AS image_available, invalid_reasons, is_valid
FROM warned_samples
