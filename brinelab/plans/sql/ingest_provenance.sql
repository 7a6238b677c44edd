SELECT 'ingest_samples' AS job, count(*) AS total_rows, count(*) FILTER (is_valid) AS valid_rows,
       total_rows - valid_rows AS invalid_rows, valid_rows / greatest(1, total_rows) AS valid_fraction,
       (SELECT coalesce(histogram(reason), MAP {})
        FROM (SELECT unnest(string_split(invalid_reasons, ';')) AS reason FROM warned_samples)
        WHERE reason <> '') AS reason_counts
FROM judged_samples
