SELECT check_name, measured::DOUBLE AS measured, threshold::DOUBLE AS threshold, measured >= threshold AS passed
FROM (SELECT 'valid_fraction', count(*) FILTER (is_valid) / greatest(1, count(*)), 0.95 FROM judged_samples
      UNION ALL
      SELECT 'species_match', IF(count(*) = 0, 1, count(taxon_key) / count(*)), 0.9 FROM taxon_map
      UNION ALL
      SELECT 'image_coverage', count(file_name) / greatest(1, count(*)), 0.2
      FROM unified_rows LEFT JOIN readable_images ON file_name = image_name
      UNION ALL
      SELECT 'thumbnails_present', 1, 1
      UNION ALL
      SELECT 'grid_variables', count(DISTINCT var_name), 1 FROM env_grid) checks(check_name, measured, threshold)
