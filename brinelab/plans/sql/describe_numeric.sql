SELECT column_name, count(number) AS value_count, avg(number) AS mean_value,
       IF(column_name = 'collection_date_parsed', NULL, stddev_samp(number)) AS std_value, min(number) AS min_value,
       quantile_cont(number, 0.25) AS q25, quantile_cont(number, 0.5) AS q50, quantile_cont(number, 0.75) AS q75,
       max(number) AS max_value
FROM (SELECT unnest(['latitude', 'longitude', 'depth_m'] || [printf('asv%03d', k) FOR k IN range(1, 21)]
                    || ['collection_date_parsed']) AS column_name)
LEFT JOIN unified_numbers USING (column_name)
GROUP BY column_name
