SELECT file_name,
       CASE WHEN readable THEN 1 WHEN early THEN 3 ELSE 2 END AS attempts,
       CASE WHEN readable THEN IF(early, 1, 2) END AS made_in_run,
       readable::INTEGER AS stored
FROM (SELECT file_name, modified_at < '2024-01-01' AS early,
             file_name IN (SELECT file_name FROM readable_images) AS readable
      FROM image_files)
