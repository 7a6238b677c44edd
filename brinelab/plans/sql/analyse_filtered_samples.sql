WITH kept AS (
    SELECT shannon_diversity, simpson_diversity, asv_count::DOUBLE AS asv_count, total_count::DOUBLE AS total_count,
           latitude, longitude, depth_m, COLUMNS('^asv\d')::DOUBLE, depth_m AS depth
    FROM unified_rows
    LEFT JOIN (SELECT row_no AS matrix_row_no, 0 - sum(share * ln(share)) AS shannon_diversity,
                      1 - sum(share * share) AS simpson_diversity, count(*) AS asv_count, sum(n) AS total_count
               FROM (SELECT *, n / sum(n) OVER (PARTITION BY row_no) AS share FROM panel_counts WHERE n > 0)
               GROUP BY ALL) USING (matrix_row_no)
    WHERE depth_m BETWEEN 10 AND 200 AND collection_date_parsed BETWEEN '2023-01-01' AND '2024-10-31'
)
SELECT column_name, count(number) AS value_count, avg(number) AS mean_value, stddev_samp(number) AS std_value,
       min(number) AS min_value, quantile_cont(number, 0.25) AS q25, quantile_cont(number, 0.5) AS q50,
       quantile_cont(number, 0.75) AS q75, max(number) AS max_value,
       IF(min(number) < max(number) AND min(depth) < max(depth), corr(number, depth), NULL) AS depth_r
FROM (SELECT unnest(['shannon_diversity', 'simpson_diversity', 'asv_count', 'total_count', 'latitude', 'longitude',
                     'depth_m'] || [printf('asv%03d', k) FOR k IN range(1, 21)]) AS column_name)
LEFT JOIN (FROM kept UNPIVOT (number FOR column_name IN (COLUMNS(* EXCLUDE (depth))))) USING (column_name)
GROUP BY column_name
