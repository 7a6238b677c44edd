SELECT row_no, sample_id, species, image_ref,
       regexp_matches(sample_id, '^tq2[34]-|quel.*us', 'i') AS id_matches,
       coalesce(regexp_matches(species, '^tq2[34]-|quel.*us', 'i'), false) AS species_matches
FROM valid_samples SEMI JOIN readable_images ON file_name = image_name
WHERE id_matches OR species_matches
