SELECT count_source, count(*) FILTER (registered AND counted) AS shared_ids,
       count(*) FILTER (NOT counted) AS samples_only, count(*) FILTER (NOT registered) AS counts_only
FROM (VALUES ('asv_matrix'), ('asv_counts')) sources(count_source)
LEFT JOIN (
    SELECT count_source, bool_or(in_register) AS registered, bool_or(NOT in_register) AS counted
    FROM (SELECT unnest(['asv_matrix', 'asv_counts']) AS count_source, sample_id, true AS in_register FROM valid_samples
          UNION ALL SELECT 'asv_matrix', sample_id, false FROM panel_counts
          UNION ALL SELECT 'asv_counts', sample_id, false FROM asv_counts)
    WHERE sample_id IS NOT NULL
    GROUP BY count_source, sample_id
) USING (count_source)
GROUP BY count_source
