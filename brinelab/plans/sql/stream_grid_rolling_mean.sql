SELECT var_name, (date_trunc('month', step_time) - to_months(back))::DATE AS window_start, count(*) AS value_cells,
       avg(cell_value) AS mean_value, min(cell_value) AS min_value, max(cell_value) AS max_value
FROM (SELECT *, unnest([0, 1, 2]) AS back FROM grid_values)
WHERE step_time IS NOT NULL AND cell_value IS NOT NULL
GROUP BY ALL
