SELECT *, round_even(n / sum(n) OVER (PARTITION BY sample_id) * 100 * 100, 0) / 100 AS relative_abundance
FROM (SELECT sample_id, row_number() OVER (PARTITION BY sample_id ORDER BY n DESC, asv_id)::INTEGER AS feature_rank,
             asv_id, n
      FROM (SELECT sample_id, asv_id, sum(n)::BIGINT AS n FROM panel_counts WHERE n > 0 GROUP BY ALL)
      SEMI JOIN valid_samples USING (sample_id))
WHERE feature_rank <= 15
