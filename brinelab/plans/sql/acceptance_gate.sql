SELECT gate_name, threshold::DOUBLE AS threshold, total_rows, valid_rows, total_rows - valid_rows AS invalid_rows,
       valid_rows / greatest(1, total_rows) AS valid_fraction, valid_fraction >= threshold AS passed,
       IF(enforced AND NOT passed, 2, 0) AS exit_code
FROM (SELECT *, (SELECT count(*) FROM samples_raw) AS total_rows, (SELECT count(*) FROM valid_samples) AS valid_rows
      FROM (VALUES ('default', 0.95, true), ('strict_warn', 0.99, false), ('strict_enforced', 0.99, true))
           gates(gate_name, threshold, enforced))
