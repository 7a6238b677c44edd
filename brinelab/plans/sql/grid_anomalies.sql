SELECT var_name, step_time, lat, lon, cell_value,
       avg(cell_value) OVER (PARTITION BY var_name, lat, lon, month(step_time)) AS usual_value,
       IF(abs(cell_value - usual_value) < 1e-9, 0, cell_value - usual_value) AS anomaly
FROM grid_values
WHERE step_time IS NOT NULL AND cell_value IS NOT NULL
