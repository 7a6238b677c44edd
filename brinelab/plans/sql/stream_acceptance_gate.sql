SELECT date_trunc('week', received_at)::DATE AS week_start, count(*) AS total_rows,
       count(*) FILTER (is_valid) AS valid_rows, total_rows - valid_rows AS invalid_rows,
       valid_rows / total_rows AS valid_fraction, valid_fraction >= 0.95 AS passed
FROM judged_samples
GROUP BY week_start
