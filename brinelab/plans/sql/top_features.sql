SELECT sample_id, feature_rank, asv_id, n,
       round_even(n / sum(n) OVER (PARTITION BY sample_id) * 100 * 100, 0) / 100 AS relative_abundance
FROM abundances
WHERE feature_rank <= 15
