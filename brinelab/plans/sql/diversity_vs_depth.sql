WITH shares AS (
    SELECT sample_id, sum(n) AS reads, sum(n) / sum(sum(n)) OVER (PARTITION BY sample_id) AS p
    FROM panel_counts WHERE n > 0 GROUP BY sample_id, asv_id
)
SELECT row_no, sample_id, depth_m, 0 - sum(p * ln(p)) AS shannon_diversity, 1 - sum(p * p) AS simpson_diversity,
       count(*) AS asv_count, sum(reads)::BIGINT AS total_count
FROM valid_samples JOIN shares USING (sample_id)
GROUP BY ALL
