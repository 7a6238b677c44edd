WITH RECURSIVE lineage(sampled_key, samples, taxon_key) AS (
    SELECT taxon_key, count(*), taxon_key FROM valid_samples JOIN taxon_map USING (species) GROUP BY taxon_key
    UNION
    SELECT sampled_key, samples, parent_key FROM lineage JOIN name_backbone USING (taxon_key)
)
SELECT taxon_key, taxon_name, taxon_rank, sum(IF(sampled_key = taxon_key, samples, 0))::BIGINT AS direct_samples,
       sum(samples)::BIGINT AS total_samples, count(*) AS sampled_taxa
FROM lineage JOIN name_backbone USING (taxon_key)
GROUP BY taxon_key, taxon_name, taxon_rank
