SELECT row_number() OVER (ORDER BY depth_m DESC NULLS LAST, sample_id, row_no) AS row_position,
       row_no, sample_id, species, collection_date, latitude, longitude, depth_m,
       count(*) OVER () AS matching_rows, (SELECT count(*) FROM valid_samples) AS total_rows,
       (count(*) OVER () + 49) // 50 AS total_pages
FROM valid_samples
WHERE collection_date_parsed >= '2023-01-01'
QUALIFY row_position BETWEEN 51 AND 100
