WITH cells AS (
    SELECT var_name, step_time, cell_y, cell_x, avg(cell_value) AS mean_value
    FROM grid_values WHERE cell_value IS NOT NULL GROUP BY ALL
)
SELECT row_no, sample_id, t.step_time AS env_time, t.mean_value AS env_temperature, b.mean_value AS bottom_depth
FROM (SELECT *, floor(8 * latitude) AS cell_y, floor(8 * longitude) AS cell_x FROM valid_samples) s
ASOF LEFT JOIN (FROM cells WHERE var_name = 'temperature' AND step_time IS NOT NULL) t
            ON s.cell_y = t.cell_y AND s.cell_x = t.cell_x AND s.collection_date_parsed >= t.step_time
LEFT JOIN (FROM cells WHERE var_name = 'bottom_depth' AND step_time IS NULL) b
       ON s.cell_y = b.cell_y AND s.cell_x = b.cell_x
