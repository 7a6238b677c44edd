SELECT asv_id, cell AS taxon, count(DISTINCT file_name) AS files,
       count(*) OVER (PARTITION BY asv_id) > 1 AS conflicting,
       listed.taxon AS listed_taxon, cell IS NOT DISTINCT FROM listed.taxon AS agrees
FROM delivered_cells LEFT JOIN asv_taxonomy listed USING (asv_id)
WHERE is_taxonomy AND cell <> '' AND NOT coalesce(isfinite(number), false)
GROUP BY asv_id, cell, listed.taxon
