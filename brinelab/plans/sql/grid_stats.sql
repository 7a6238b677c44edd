SELECT var_name, count(cell_value) AS value_cells, count(*) - count(cell_value) AS missing_cells,
       min(cell_value) AS min_value, max(cell_value) AS max_value, avg(cell_value) AS mean_value,
       stddev_pop(cell_value) AS std_value
FROM grid_values
GROUP BY var_name
