SELECT var_name, lat, lon, step_time, cell_value
FROM grid_values
QUALIFY step_time IS NOT DISTINCT FROM min(step_time) OVER (PARTITION BY var_name)
