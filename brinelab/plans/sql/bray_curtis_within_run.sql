WITH cells AS (SELECT asv_table_ref, sample_id, asv_id, sum(n) AS n FROM detections GROUP BY ALL),
depths AS (SELECT asv_table_ref, sample_id, sum(n) AS reads FROM cells GROUP BY ALL),
in_common AS (
    SELECT asv_table_ref, a.sample_id AS sample_a, b.sample_id AS sample_b, count(*) AS features,
           sum(a.n + b.n - abs(a.n - b.n)) AS reads_alike
    FROM cells a JOIN cells b USING (asv_table_ref, asv_id) WHERE a.sample_id < b.sample_id GROUP BY ALL
)
SELECT asv_table_ref, sample_a, sample_b, coalesce(features, 0) AS shared_features,
       (reads - coalesce(reads_alike, 0)) / reads AS bray_curtis
FROM (SELECT asv_table_ref, a.sample_id AS sample_a, b.sample_id AS sample_b, a.reads + b.reads AS reads
      FROM depths a JOIN depths b USING (asv_table_ref) WHERE a.sample_id < b.sample_id)
LEFT JOIN in_common USING (asv_table_ref, sample_a, sample_b)
