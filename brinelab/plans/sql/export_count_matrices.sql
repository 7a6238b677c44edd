WITH cells AS (
    SELECT asv_table_ref, sample_id, asv_id, sum(n) AS n FROM detections WHERE asv_table_ref IS NOT NULL GROUP BY ALL
),
run_features AS (
    SELECT DISTINCT asv_table_ref, asv_id, coalesce(taxon, 'unassigned') AS taxon
    FROM cells LEFT JOIN asv_taxonomy USING (asv_id)
),
lines AS (
    SELECT asv_table_ref, 1 AS line_no, ['sample_id'] || list(asv_id ORDER BY asv_id) AS texts
    FROM run_features GROUP BY asv_table_ref
    UNION ALL
    SELECT asv_table_ref, 2, ['taxonomy'] || list(taxon ORDER BY asv_id) FROM run_features GROUP BY asv_table_ref
    UNION ALL
    SELECT asv_table_ref, 2 + row_number() OVER (PARTITION BY asv_table_ref ORDER BY sample_id),
           [sample_id] || list(coalesce(n, 0)::VARCHAR ORDER BY asv_id)
    FROM (SELECT DISTINCT asv_table_ref, sample_id FROM cells)
    JOIN run_features USING (asv_table_ref)
    LEFT JOIN cells USING (asv_table_ref, sample_id, asv_id)
    GROUP BY asv_table_ref, sample_id
)
SELECT asv_table_ref, line_no,
       array_to_string([regexp_replace(text, '[\t\r\n]', ' ', 'g') FOR text IN texts], chr(9)) AS line_text
FROM lines
