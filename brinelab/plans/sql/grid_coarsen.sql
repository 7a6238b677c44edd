SELECT var_name, date_trunc('quarter', step_time)::DATE AS quarter_start, floor(lat)::INTEGER AS lat_degree,
       floor(lon)::INTEGER AS lon_degree, count(cell_value) AS value_cells,
       count(*) - count(cell_value) AS missing_cells,
       sum(cell_value * cos(radians(lat))) / sum(cos(radians(lat))) FILTER (cell_value IS NOT NULL) AS mean_value,
       min(cell_value) AS min_value, max(cell_value) AS max_value
FROM grid_values
WHERE step_time IS NOT NULL
GROUP BY ALL
