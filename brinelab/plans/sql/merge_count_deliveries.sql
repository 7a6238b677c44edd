SELECT sample_id, asv_id, sum(n)::BIGINT AS n, sum(delivered_n)::BIGINT AS delivered_n
FROM (SELECT sample_id, asv_id, n, 0 AS delivered_n FROM detections
      UNION ALL
      SELECT sample_id, asv_id, n, n FROM delivered_counts WHERE sample_id IS NOT NULL)
GROUP BY ALL
