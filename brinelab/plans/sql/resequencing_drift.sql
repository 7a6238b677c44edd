WITH cells AS (
    SELECT sample_id, asv_table_ref, asv_id, sum(n) AS n FROM detections WHERE asv_table_ref IS NOT NULL GROUP BY ALL
),
readings AS (
    SELECT sample_id, asv_table_ref, count(*) OVER (PARTITION BY sample_id) AS runs, sum(n)::BIGINT AS reads,
           sum(sum(n)) OVER (PARTITION BY sample_id) - sum(n) AS other_reads
    FROM cells GROUP BY sample_id, asv_table_ref QUALIFY runs > 1
)
SELECT sample_id, asv_table_ref, runs, reads,
       sum(abs(coalesce(n, 0) / reads - (pooled - coalesce(n, 0)) / other_reads)) / 2 AS drift
FROM readings
JOIN (SELECT sample_id, asv_id, sum(n) AS pooled FROM cells GROUP BY ALL) USING (sample_id)
LEFT JOIN cells USING (sample_id, asv_table_ref, asv_id)
GROUP BY ALL
