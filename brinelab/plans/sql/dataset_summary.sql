SELECT count(*) AS total_samples, count(file_name) AS samples_with_images, count(matrix_row_no) AS samples_with_asv,
       count(latitude + longitude) AS samples_with_coordinates,
       round_even(1000 * samples_with_images / nullif(total_samples, 0), 0) / 10 AS images_percent,
       round_even(1000 * samples_with_asv / nullif(total_samples, 0), 0) / 10 AS asv_percent,
       round_even(1000 * samples_with_coordinates / nullif(total_samples, 0), 0) / 10 AS coordinates_percent,
       count(DISTINCT species) AS unique_species,
       min(collection_date_parsed)::DATE AS date_min, max(collection_date_parsed)::DATE AS date_max,
       min(depth_m) AS depth_min, max(depth_m) AS depth_max, avg(depth_m) AS depth_mean,
       min(latitude) AS lat_min, max(latitude) AS lat_max, min(longitude) AS lon_min, max(longitude) AS lon_max
FROM unified_rows LEFT JOIN readable_images ON file_name = image_name
