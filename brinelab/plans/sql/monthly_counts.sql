SELECT collection_month, count(*) AS samples FROM valid_samples GROUP BY ALL
