SELECT species, CASE WHEN name = '' THEN 'blank' WHEN taxon_key IS NULL THEN 'unmatched' ELSE 'matched' END AS status,
       taxon_key, accepted_name, taxon_rank
FROM taxon_map
