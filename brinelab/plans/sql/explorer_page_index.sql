SELECT row_no, row_number() OVER (ORDER BY species NULLS LAST, collection_date, row_no) AS row_position,
       (row_position - 1) // 50 + 1 AS page_no, ((row_position - 1) % 50 + 1)::INTEGER AS page_row,
       sample_id, species, collection_date
FROM valid_samples
