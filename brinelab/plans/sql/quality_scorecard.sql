SELECT *, measured >= threshold AS passed
FROM (SELECT unnest(['data_ingestion', 'image_coverage', 'asv_coverage', 'geographic_coverage']) AS check_name,
             unnest([count(*), count(file_name) / greatest(1, count(*)), count(matrix_row_no) / greatest(1, count(*)),
                     count(latitude + longitude) / greatest(1, count(*))]) AS measured,
             unnest([1, 0.2, 0.8, 0.5])::DOUBLE AS threshold
      FROM unified_rows LEFT JOIN readable_images ON file_name = image_name)
