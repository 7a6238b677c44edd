SELECT *, total_count / sum(total_count) OVER (PARTITION BY sample_id) AS read_share
FROM (SELECT sample_id, coalesce(taxon, 'unassigned') AS taxon, count(*) AS asv_count, sum(n)::BIGINT AS total_count
      FROM abundances LEFT JOIN asv_taxonomy USING (asv_id)
      GROUP BY ALL)
