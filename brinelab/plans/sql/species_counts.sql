SELECT species, count(*) AS samples, count(*) / sum(count(*)) OVER () AS sample_share
FROM valid_samples
WHERE species IS NOT NULL
GROUP BY species
