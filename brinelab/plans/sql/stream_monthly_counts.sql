SELECT collection_month, species, count(*) AS samples,
       count(*) FILTER (received_at > collection_date_parsed + INTERVAL 720 HOURS) AS late_samples,
       max(received_at) AS last_received_at
FROM valid_samples
GROUP BY collection_month, species
