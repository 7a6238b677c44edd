SELECT reason, reason NOT IN ('image_missing', 'image_not_found', 'duplicate_sample_id') AS severe,
       count(*) AS row_count, count(*) FILTER (NOT is_valid) AS quarantined_rows
FROM (SELECT unnest(string_split(invalid_reasons, ';')) AS reason, is_valid FROM warned_samples)
WHERE reason <> ''
GROUP BY reason
