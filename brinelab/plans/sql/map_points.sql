SELECT row_no, latitude AS lat, longitude AS lon, sample_id, species, depth_m, collection_date,
       coalesce(asv_count, 0) AS asv_count
FROM valid_samples LEFT JOIN diversities USING (sample_id)
ORDER BY row_no
LIMIT 2000
