SELECT var_name, step_time, count(cell_value) AS value_cells, avg(cell_value) AS mean_value
FROM grid_values
WHERE step_time IS NOT NULL
GROUP BY ALL
