SELECT *
FROM diversities
JOIN (SELECT sample_id, max(loaded_at) AS last_loaded_at FROM detections GROUP BY ALL) USING (sample_id)
