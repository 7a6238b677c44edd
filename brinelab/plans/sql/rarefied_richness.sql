-- The chance of missing a feature is the product, over the 1,000 draws, of the chances of drawing another.
SELECT sample_id, count(*) AS asv_count, sample_total AS total_count,
       sum(CASE WHEN sample_total - n >= 1000
                THEN 1 - list_product([1 - n / (sample_total - drawn) FOR drawn IN range(1000)])
                WHEN sample_total >= 1000 THEN 1 END) AS expected_richness
FROM abundances
GROUP BY sample_id, sample_total
