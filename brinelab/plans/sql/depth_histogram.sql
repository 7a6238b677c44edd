WITH binned AS (
    SELECT min(depth_m) OVER () AS lo, max(depth_m) OVER () AS hi, IF(lo = hi, 1, 50) AS bins,
           IF(lo = hi, 1, least(50, floor(50 * (depth_m - lo) / (hi - lo)) + 1)) AS bin_no
    FROM valid_samples WHERE depth_m IS NOT NULL
)
SELECT bin_no::INTEGER AS bin_no, lo + (bin_no - 1) * (hi - lo) / bins AS bin_start,
       lo + bin_no * (hi - lo) / bins AS bin_end, coalesce(samples, 0) AS samples
FROM (SELECT *, unnest(range(1, bins + 1)) AS bin_no FROM (SELECT DISTINCT lo, hi, bins FROM binned))
LEFT JOIN (SELECT bin_no, count(*) AS samples FROM binned GROUP BY ALL) USING (bin_no)
