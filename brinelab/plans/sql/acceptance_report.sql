SELECT count(*) FILTER (is_valid) AS total_samples,
       count(*) FILTER (NOT is_valid) AS invalid_samples,
       round_even(1000 * total_samples / greatest(1, count(*)), 0) / 1000 AS valid_fraction,
       valid_fraction >= 0.95 AS criterion_valid_fraction,
       true AS unified_exists,
       (SELECT count(*) FROM unified_rows ANTI JOIN readable_images ON file_name = image_name) AS missing_images
FROM judged_samples
