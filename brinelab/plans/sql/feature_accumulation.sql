SELECT *, sum(features_new) OVER (PARTITION BY species ORDER BY collection_month)::BIGINT AS features_so_far
FROM (SELECT species, collection_month, count(DISTINCT sample_id) AS samples, count(DISTINCT asv_id) AS features_seen,
             count(DISTINCT asv_id) FILTER (collection_month = first_month) AS features_new
      FROM (SELECT *, min(collection_month) OVER (PARTITION BY species, asv_id) AS first_month
            FROM first_samples JOIN abundances USING (sample_id) WHERE species IS NOT NULL)
      GROUP BY species, collection_month)
