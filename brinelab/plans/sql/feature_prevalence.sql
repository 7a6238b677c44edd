SELECT asv_id, count(*) AS samples, count(*) / (SELECT count(*) FROM diversities) AS prevalence,
       sum(n)::BIGINT AS total_count, sum(share) / (SELECT count(*) FROM diversities) AS mean_share,
       first(sample_id ORDER BY n DESC, sample_id) AS top_sample_id
FROM abundances
GROUP BY asv_id
