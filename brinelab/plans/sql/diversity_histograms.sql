WITH binned AS (
    SELECT metric, min(x) OVER (PARTITION BY metric) AS lo, max(x) OVER (PARTITION BY metric) AS hi,
           IF(lo = hi, 1, 20) AS bins, IF(lo = hi, 1, least(20, floor(20 * (x - lo) / (hi - lo)) + 1)) AS bin_no
    FROM (SELECT unnest(['shannon', 'simpson']) AS metric, unnest([shannon_diversity, simpson_diversity]) AS x
          FROM diversities)
)
SELECT metric, bin_no::INTEGER AS bin_no, lo + (bin_no - 1) * (hi - lo) / bins AS bin_start,
       lo + bin_no * (hi - lo) / bins AS bin_end, coalesce(samples, 0) AS samples
FROM (SELECT *, unnest(range(1, bins + 1)) AS bin_no FROM (SELECT DISTINCT metric, lo, hi, bins FROM binned))
LEFT JOIN (SELECT metric, bin_no, count(*) AS samples FROM binned GROUP BY ALL) USING (metric, bin_no)
