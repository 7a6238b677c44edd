SELECT file_name,
       CASE WHEN file_bytes IS NULL THEN 'not_found' WHEN ids IS NULL THEN 'unused' WHEN ids = 1 THEN 'linked'
            ELSE 'shared' END AS status,
       coalesce(named, 0) AS sample_rows, coalesce(ids, 0) AS sample_ids, octet_length(file_bytes) AS size_bytes
FROM (SELECT image_name AS file_name, count(*) AS named, count(DISTINCT sample_id) AS ids
      FROM valid_samples WHERE image_ref IS NOT NULL GROUP BY ALL)
FULL JOIN image_files USING (file_name)
