WITH pairs AS (
    SELECT a.column_name AS col_a, b.column_name AS col_b, count(*) AS pair_rows,
           IF(min(a.number) < max(a.number) AND min(b.number) < max(b.number), corr(a.number, b.number), NULL) AS r
    FROM unified_numbers a JOIN unified_numbers b USING (row_no, matrix_row_no)
    WHERE a.number IS NOT NULL AND b.number IS NOT NULL
    GROUP BY ALL
),
listed AS (
    SELECT ['latitude', 'longitude', 'depth_m'] || [printf('asv%03d', k) FOR k IN range(1, 21)] AS names
)
SELECT col_a, col_b, coalesce(pair_rows, 0) AS pair_rows, r
FROM (SELECT col_a, unnest(names) AS col_b FROM (SELECT unnest(names) AS col_a, names FROM listed))
LEFT JOIN pairs USING (col_a, col_b)
