SELECT row_no, asv_id, sample_id, n, taxon
FROM panel_counts LEFT JOIN (SELECT asv_id, cell AS taxon FROM panel_cells WHERE is_taxonomy) USING (asv_id)
WHERE n > 0
