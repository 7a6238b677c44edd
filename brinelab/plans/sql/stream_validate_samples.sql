SELECT row_no, sample_id, collection_date_parsed, latitude, longitude, depth_m, species,
       concat_ws(';', nullif(errors, ''), image_warning) AS invalid_reasons, is_valid
FROM warned_samples
