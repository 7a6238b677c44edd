SELECT row_no, sample_id, depth_m, deepest_bottom,
       CASE WHEN cell_y IS NULL THEN 'outside_grid' WHEN NOT is_sea THEN 'on_land'
            WHEN deepest_bottom IS NULL THEN 'unknown_bottom'
            WHEN depth_m > deepest_bottom * 1.1 THEN 'below_sea_floor' ELSE 'plausible' END AS position_status
FROM valid_samples
LEFT JOIN (SELECT cell_y, cell_x, count(cell_value) > 0 AS is_sea,
                  max(cell_value) FILTER (var_name = 'bottom_depth') AS deepest_bottom
           FROM grid_values GROUP BY ALL)
       ON cell_y = floor(8 * latitude) AND cell_x = floor(8 * longitude)
