SELECT sample_id, 0 - sum(p * ln(p)) AS shannon_diversity, 1 - sum(p * p) AS simpson_diversity, count(*) AS asv_count,
       sum(n)::BIGINT AS total_count, max(n) AS max_count, min(n) AS min_count
FROM (SELECT sample_id, n, n / sum(n) OVER (PARTITION BY sample_id) AS p FROM abundances WHERE feature_rank <= 15)
GROUP BY sample_id
