SELECT count(*) AS rows, count(file_name) AS images_available
FROM unified_rows LEFT JOIN readable_images ON file_name = image_name
