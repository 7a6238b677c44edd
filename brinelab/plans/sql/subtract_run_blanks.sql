SELECT sample_id, asv_id, sum(n)::BIGINT AS n_raw, sum(least(n, background))::BIGINT AS n_removed,
       n_raw - n_removed AS n_clean
FROM (SELECT *, max(IF(is_blank AND asv_table_ref IS NOT NULL, n, 0)) OVER (PARTITION BY asv_table_ref, asv_id)
                    AS background
      FROM (SELECT asv_table_ref, sample_id, asv_id, starts_with(sample_id, 'BLANK-') AS is_blank, sum(n) AS n
            FROM detections GROUP BY ALL))
WHERE NOT is_blank
GROUP BY sample_id, asv_id
