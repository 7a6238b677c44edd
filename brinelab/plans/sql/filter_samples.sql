SELECT row_no, matrix_row_no, sample_id, collection_date_parsed, latitude, longitude, depth_m, species
FROM unified_rows
WHERE species IN ('Velquora brimata', 'Zanthurix ollensis', 'Quelmodon tarvus')
  AND depth_m BETWEEN 10 AND 200
  AND collection_date_parsed BETWEEN '2022-03-01' AND '2024-05-31'
  AND latitude BETWEEN -30 AND 45
  AND longitude BETWEEN -120 AND 70.1
  AND has_asv
