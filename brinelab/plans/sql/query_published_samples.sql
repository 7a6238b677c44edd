SELECT asv_table_ref, count(*) AS samples, count(DISTINCT sample_id) AS sample_ids,
       count(DISTINCT species) AS species_count, min(collection_date_parsed) AS first_collected,
       max(collection_date_parsed) AS last_collected, avg(depth_m) AS depth_mean
FROM valid_samples GROUP BY ALL
