-- Definitions that the statements share. [\t-\r\x85\pZ] is Unicode white space.
WITH marked_samples AS (
    SELECT row_no, received_at,
           CASE WHEN COLUMNS(* EXCLUDE (row_no, received_at)) NOT IN (
               '', 'NA', 'N/A', 'NULL', '-999', '-9999', 'n/a', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan',
               '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'
           ) THEN COLUMNS(* EXCLUDE (row_no, received_at)) END
    FROM samples_raw
),
trimmed_cells AS (
    SELECT row_no,
           regexp_replace(COLUMNS('^(collection_date|latitude|longitude|depth_m)$'),
                          '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')
    FROM marked_samples
),
parsed_cells AS (
    SELECT row_no,
           CASE WHEN regexp_full_match(COLUMNS('itude|depth'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                 AND isfinite(TRY_CAST(COLUMNS('itude|depth') AS DOUBLE))
                THEN TRY_CAST(COLUMNS('itude|depth') AS DOUBLE) END,
           CASE WHEN regexp_full_match(collection_date, '\d{4}(-\d\d-|/\d\d/)\d\d'
                                       || '([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(Z|[+-]\d\d:\d\d)?)?')
                 AND collection_date[:4] BETWEEN '1678' AND '2261'
                THEN TRY_CAST(replace(collection_date[:19], '/', '-') AS TIMESTAMP) END AS collection_date_parsed
    FROM trimmed_cells
),
cleaned_samples AS (
    SELECT row_no, sample_id, collection_date, collection_date_parsed, p.latitude, p.longitude, p.depth_m,
           species, image_ref, asv_table_ref, notes, received_at
    FROM marked_samples JOIN parsed_cells p USING (row_no)
),
judged_samples AS (
    SELECT *, split_part(image_ref, '/', -1) AS image_name,
           concat_ws(';',
               IF(regexp_matches(sample_id, '[^\t-\r\x85\pZ]'), NULL, 'missing_sample_id'),
               IF(latitude BETWEEN -90 AND 90, NULL, 'invalid_latitude'),
               IF(longitude BETWEEN -180 AND 180, NULL, 'invalid_longitude'),
               IF(collection_date_parsed IS NULL, 'invalid_collection_date', NULL),
               IF(depth_m < 0, 'invalid_depth', NULL)) AS errors,
           errors = '' AS is_valid
    FROM cleaned_samples
),
warned_samples AS (
    SELECT j.*, f.file_name IS NOT NULL AS image_found,
           CASE WHEN image_ref IS NULL THEN 'image_missing' WHEN NOT image_found THEN 'image_not_found' END
               AS image_warning,
           IF(count(*) OVER (PARTITION BY sample_id) > 1, 'duplicate_sample_id', NULL) AS id_warning,
           concat_ws(';', nullif(errors, ''), image_warning, id_warning) AS invalid_reasons
    FROM judged_samples j LEFT JOIN image_files f ON f.file_name = j.image_name AND image_ref IS NOT NULL
),
valid_samples AS (
    SELECT *, strftime(collection_date_parsed, '%Y-%m') AS collection_month FROM judged_samples WHERE is_valid
),
first_samples AS (
    SELECT * FROM valid_samples QUALIFY row_no = min(row_no) OVER (PARTITION BY sample_id)
),
taxon_map AS (
    SELECT species, name, taxon_key, accepted_name, taxon_rank
    FROM (SELECT DISTINCT species, lower(regexp_replace(species, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')) AS name
          FROM valid_samples WHERE species IS NOT NULL)
    LEFT JOIN name_backbone
           ON name <> '' AND name = lower(regexp_replace(taxon_name, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'))
    QUALIFY row_number() OVER (PARTITION BY species ORDER BY taxon_key) = 1
),
panel_cells AS (
    SELECT *, row_no = min(row_no) OVER ()
              AND bool_or(NOT coalesce(regexp_full_match(regexp_replace(cell, '\.', ''), '\d+'), false))
                  OVER (PARTITION BY row_no) AS is_taxonomy
    FROM asv_matrix UNPIVOT INCLUDE NULLS (cell FOR asv_id IN (COLUMNS('^asv')))
),
panel_counts AS (
    SELECT row_no, sample_id, asv_id,
           coalesce(TRY_CAST(trunc(TRY_CAST(regexp_extract(
               cell, '^[\t-\r\x85\pZ]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[\t-\r\x85\pZ]*$', 1
           ) AS DOUBLE)) AS BIGINT), 0) AS n
    FROM panel_cells WHERE NOT is_taxonomy
),
panel_rows AS (
    SELECT * RENAME (row_no AS matrix_row_no)
    FROM panel_counts PIVOT (max(n) FOR asv_id IN (
        'asv001', 'asv002', 'asv003', 'asv004', 'asv005', 'asv006', 'asv007', 'asv008', 'asv009', 'asv010',
        'asv011', 'asv012', 'asv013', 'asv014', 'asv015', 'asv016', 'asv017', 'asv018', 'asv019', 'asv020'
    ))
),
unified_rows AS (
    SELECT *, matrix_row_no IS NOT NULL AS has_asv FROM valid_samples LEFT JOIN panel_rows USING (sample_id)
),
unified_numbers AS (
    SELECT *
    FROM (SELECT row_no, coalesce(matrix_row_no, 0) AS matrix_row_no, latitude, longitude, depth_m,
                 COLUMNS('^asv\d')::DOUBLE, epoch(collection_date_parsed) AS collection_date_parsed
          FROM unified_rows)
    UNPIVOT INCLUDE NULLS (number FOR column_name IN (COLUMNS(* EXCLUDE (row_no, matrix_row_no))))
),
detections AS (
    SELECT * FROM asv_counts WHERE n > 0 AND sample_id IS NOT NULL AND asv_id IS NOT NULL
),
abundances AS (
    SELECT *, sum(n) OVER (PARTITION BY sample_id)::BIGINT AS sample_total, n / sample_total AS share,
           row_number() OVER (PARTITION BY sample_id ORDER BY n DESC, asv_id)::INTEGER AS feature_rank
    FROM (SELECT sample_id, asv_id, sum(n)::BIGINT AS n FROM detections GROUP BY ALL)
),
diversities AS (
    SELECT sample_id, 0 - sum(share * ln(share)) AS shannon_diversity, 1 - sum(share * share) AS simpson_diversity,
           count(*) AS asv_count, sum(n)::BIGINT AS total_count
    FROM abundances GROUP BY ALL
),
grid_values AS (
    SELECT var_name, step_time, lat, lon, IF(isfinite(cell_value), cell_value, NULL) AS cell_value,
           floor(8 * lat) AS cell_y, floor(8 * lon) AS cell_x
    FROM env_grid
),
delivered_lines AS (
    SELECT file_name, generate_subscripts(lines, 1) AS line_no, string_split(unnest(lines), chr(9)) AS cells,
           string_split(lines[1], chr(9)) AS header
    FROM (SELECT file_name, [line FOR line IN regexp_split_to_array(file_text, '\r?\n') IF line <> ''] AS lines
          FROM matrix_files)
),
delivered_cells AS (
    SELECT *, line_no = 2 AND bool_or(NOT regexp_full_match(regexp_replace(cell, '\.', ''), '\d+'))
                                  OVER (PARTITION BY file_name, line_no) AS is_taxonomy,
           TRY_CAST(regexp_extract(
               cell, '^[\t-\r\x85\pZ]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[\t-\r\x85\pZ]*$', 1
           ) AS DOUBLE) AS number
    FROM (SELECT file_name, line_no, nullif(cells[1], '') AS sample_id, unnest(header[2:]) AS asv_id,
                 coalesce(unnest(cells[2:]), '') AS cell
          FROM delivered_lines
          WHERE header[1] = 'sample_id'
            AND file_name NOT IN (SELECT file_name FROM delivered_lines WHERE len(cells) > len(header)))
),
delivered_counts AS (
    SELECT file_name, line_no, asv_id, sample_id, sum(TRY_CAST(trunc(number) AS BIGINT))::BIGINT AS n
    FROM delivered_cells WHERE NOT is_taxonomy AND TRY_CAST(trunc(number) AS BIGINT) > 0 GROUP BY ALL
)
