SELECT var_name, IF(count(step_time) > 0, 'time,lat,lon', 'lat,lon') AS dims, count(DISTINCT step_time) AS time_steps,
       count(DISTINCT lat) AS lat_points, count(DISTINCT lon) AS lon_points, count(*) AS cells,
       min(step_time) AS first_time, max(step_time) AS last_time
FROM env_grid
GROUP BY var_name
