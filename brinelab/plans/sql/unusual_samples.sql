WITH members AS (
    SELECT sample_id, species, count(*) OVER (PARTITION BY species) AS samples
    FROM first_samples SEMI JOIN diversities USING (sample_id) WHERE species IS NOT NULL QUALIFY samples >= 20
),
centres AS (
    SELECT species, asv_id, sum(sqrt(share) / samples) AS centre FROM members JOIN abundances USING (sample_id)
    GROUP BY ALL
),
distances AS (
    SELECT sample_id, species, sqrt(sum((coalesce(sqrt(share), 0) - centre) ** 2)) AS distance
    FROM members JOIN centres USING (species) LEFT JOIN abundances USING (sample_id, asv_id)
    GROUP BY ALL
)
SELECT *,
       IF(stddev_samp(distance) OVER kind >= 1e-6,
          (distance - avg(distance) OVER kind) / stddev_samp(distance) OVER kind, NULL) AS z_score,
       coalesce(z_score > 3, false) AS unusual
FROM distances
WINDOW kind AS (PARTITION BY species)
