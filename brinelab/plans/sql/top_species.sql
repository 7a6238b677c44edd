SELECT row_number() OVER (ORDER BY samples DESC, species)::INTEGER AS species_rank, species, samples,
       samples / sum(samples) OVER () AS pie_share
FROM (SELECT species, count(*) AS samples FROM valid_samples WHERE species IS NOT NULL
      GROUP BY species ORDER BY samples DESC, species LIMIT 10)
