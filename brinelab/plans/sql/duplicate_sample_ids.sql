SELECT sample_id, count(*) AS row_count, count(*) FILTER (is_valid) AS valid_rows,
       count(DISTINCT (collection_date_parsed, latitude, longitude, depth_m, species, image_ref, asv_table_ref))
           AS versions,
       min(row_no) AS first_row_no, max(row_no) AS last_row_no
FROM judged_samples
GROUP BY sample_id
HAVING count(*) > 1
