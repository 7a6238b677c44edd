"""Convert wide TSV count matrices (``file_name``, ``file_text``), each with its own features, to and from long format.

Cells are handled as arrays rather than columns, so a matrix can have any number of features.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brinelab.functions.cells import as_count, as_number
from brinelab.functions.text import count_occurrences
from brinelab.operators.abundance import filter_detections_with_run, with_taxa
from brinelab.operators.distribution import explode_and_repartition
from brinelab.operators.joins import broadcast_if_small, lookup_join
from brinelab.operators.matrix import TAXONOMY_LABEL, contains_taxon_names
from brinelab.operators.packing import (
    pack_within_partitions,
    merge_packed_batches,
    dictionary_encode_sorted,
)
from brinelab.operators.projection import with_columns_evaluated_once
from brinelab.operators.ranking import with_row_number
from brinelab.scratch import stored
from brinelab.sources.run_folders import folder_name

LINES_PER_PART = 2000

_RUN_COLUMN = "asv_table_ref"
_HEADER_LINES = 2
# Target average number of count rows that each task formats into lines.
_CELLS_PER_TASK = 2_000_000


def validate_files(files: DataFrame) -> DataFrame:
    """Return each file's validation status: ``empty``, ``wrong_header``, ``line_too_long`` or ``ok``."""
    return _with_file_status(files).select("file_name", "status")


def parse_long_counts(files: DataFrame) -> DataFrame:
    """Parse all valid files into one row per line and feature with a positive count."""
    file_bodies = (
        _with_file_status(files)
        .filter("status = 'ok'")
        .withColumn("lines_above", F.expr("IF(has_taxonomy, 2, 1)"))
        .selectExpr(
            "file_name",
            "header",
            "lines_above",
            "slice(lines, lines_above + 1, size(lines)) AS body",
        )
    )
    lines = explode_and_repartition(file_bodies, "body").select(
        "*",
        F.expr("element_no + lines_above").alias("line_no"),
        F.nullif(F.substring_index("element", "\t", 1), F.lit("")).alias("sample_id"),
    )
    cells = (
        lines.select(
            "*", F.posexplode(F.split("element", "\t")).alias("position", "cell")
        )
        .filter("position > 0 AND cell NOT IN ('0', '')")
        .withColumn("asv_id", F.get("header", "position"))
    )
    positive_counts = with_columns_evaluated_once(
        cells, {"n": as_count("cell")}
    ).filter("n > 0")
    # Including block_no in the grouping key avoids a second shuffle when summing duplicate header columns.
    summed_counts = positive_counts.groupBy(
        "file_name", "block_no", "line_no", "asv_id", "sample_id"
    ).agg(F.sum("n").alias("n"))
    return summed_counts.drop("block_no")


def taxonomy_audit(files: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Check the taxon assignments in the files' taxonomy rows against each other and the reference ``taxonomy``."""
    assignments = (
        _with_file_status(files)
        .filter("status = 'ok' AND has_taxonomy")
        .select("*", F.posexplode("second_line").alias("position", "taxon"))
        .filter(F.expr("position > 0 AND taxon != ''") & as_number("taxon").isNull())
        .groupBy(F.get("header", "position").alias("asv_id"), "taxon")
        .agg(F.count_distinct("file_name").alias("files"))
        .withColumn("conflicting", F.count("*").over(Window.partitionBy("asv_id")) > 1)
    )
    reference_taxa = taxonomy.selectExpr("asv_id", "taxon AS listed_taxon")
    return assignments.join(reference_taxa, "asv_id", "left").withColumn(
        "agrees", F.expr("taxon <=> listed_taxon")
    )


def build_matrix_lines(
    counts: DataFrame, taxonomy: DataFrame, lines_per_part: int = LINES_PER_PART
) -> DataFrame:
    """Build the numbered TSV matrix lines for each sequencing run: header, taxonomy row, then one line per sample.

    The output is ready to write: each partition is sorted by ``run`` (the folder name) and line number, and the
    parts of a large matrix are assigned to partitions in ascending order. The counts are shuffled once and sorted
    in sparse form; zeros are filled in only afterwards.
    """
    part_size = max(lines_per_part, _HEADER_LINES + 1)
    cells = filter_detections_with_run(counts).withColumn(
        "sample_id", F.col("sample_id").cast("string")
    )
    samples = stored(cells.groupBy(_RUN_COLUMN, "sample_id").count(), "matrix-samples")
    cell_count = samples.agg(F.zeroifnull(F.sum("count"))).first()[0]
    num_tasks = max(
        counts.sparkSession.sparkContext.defaultParallelism,
        math.ceil(cell_count / _CELLS_PER_TASK),
    )
    task_id = F.expr(
        f"int((part * {num_tasks} + pmod(xxhash64({_RUN_COLUMN}), {num_tasks})) DIV parts)"
    )
    packed_inputs = _pack_part_inputs(cells, samples, taxonomy, part_size).withColumn(
        "task", task_id
    )

    def build_part_lines(part: pa.Table) -> pa.Table:
        return _build_sparse_lines(part, part_size)

    column_types = {field.name: field.dataType for field in packed_inputs.schema}
    schema = (
        f"{_RUN_COLUMN} {column_types[_RUN_COLUMN].simpleString()}, line_no bigint, label string, width int, titles array<string>, "
        f"filled array<struct<position: int, n: {column_types['n'].elementType.simpleString()}>>"
    )
    formatted_cells = F.when(F.isnull("titles"), _format_dense_counts()).otherwise(
        _format_header_cells()
    )
    return (
        packed_inputs.repartitionById(num_tasks, "task")
        .groupBy("task", _RUN_COLUMN, "part")
        .applyInArrow(build_part_lines, schema)
        .withColumn("run", folder_name(_RUN_COLUMN))
        .sortWithinPartitions("run", "line_no")
        .select(
            "run",
            _RUN_COLUMN,
            "line_no",
            F.concat(_replace_tabs_and_newlines(F.col("label")), formatted_cells).alias(
                "line_text"
            ),
        )
    )


def _pack_part_inputs(
    cells: DataFrame, samples: DataFrame, taxonomy: DataFrame, part_size: int
) -> DataFrame:
    """Pack the inputs for each ``part`` of a run's ``parts``: its samples' counts and the run's features by taxon."""
    part_counts = samples.groupBy(_RUN_COLUMN).agg(
        F.ceil((F.count("*") + _HEADER_LINES) / part_size).alias("parts")
    )
    multipart_runs = broadcast_if_small(part_counts.filter("parts > 1"))
    sample_parts = with_row_number(
        lookup_join(samples, multipart_runs, _RUN_COLUMN, "inner"),
        ["sample_id"],
        "place",
        [_RUN_COLUMN],
    )
    sample_parts = sample_parts.selectExpr(
        _RUN_COLUMN,
        "sample_id",
        "parts",
        f"(place + {_HEADER_LINES} - 1) DIV {part_size} AS part",
    )
    read_counts = lookup_join(
        pack_within_partitions(cells, [_RUN_COLUMN, "sample_id"]),
        broadcast_if_small(sample_parts),
        [_RUN_COLUMN, "sample_id"],
    )

    # Deduplicate the features of multipart runs first, since they are replicated to every part.
    features = cells.select(_RUN_COLUMN, "asv_id")
    multipart_features = lookup_join(
        features, multipart_runs, _RUN_COLUMN, "left_semi"
    ).distinct()
    features = lookup_join(features, multipart_runs, _RUN_COLUMN, "left_anti").union(
        multipart_features
    )
    features_with_taxa = with_taxa(
        features, broadcast_if_small(taxonomy.select("asv_id", "taxon"))
    )
    headers = lookup_join(
        pack_within_partitions(features_with_taxa, [_RUN_COLUMN, "taxon"], {}),
        multipart_runs,
        _RUN_COLUMN,
    )
    headers = headers.withColumn(
        "part", F.explode_outer(F.sequence(F.lit(0), F.col("parts") - 1))
    )
    return read_counts.unionByName(headers, allowMissingColumns=True).fillna(
        {"part": 0, "parts": 1}
    )


def _build_sparse_lines(packed_inputs: pa.Table, part_size: int) -> pa.Table:
    """Build one part's lines: a ``label`` plus either header cells (``titles``) or sparse summed counts (``filled``)."""
    feature_rows = packed_inputs.filter(packed_inputs["sample_id"].is_null())
    features = feature_rows["asv_id"].combine_chunks()
    feature_ids, codes = dictionary_encode_sorted(features.flatten())
    taxa = feature_rows["taxon"].take(
        features.value_parent_indices().take(np.unique(codes, return_index=True)[1])
    )

    read_counts = packed_inputs.select(["sample_id", "asv_id", "n"]).filter(
        packed_inputs["sample_id"].is_valid()
    )
    read_counts = merge_packed_batches(
        read_counts.combine_chunks().to_batches()[0], ["sample_id"]
    ).sort_by("sample_id")
    positions = pc.index_in(read_counts["asv_id"].flatten(), feature_ids)
    sparse_counts = pa.StructArray.from_arrays(
        [positions, read_counts["n"].flatten()], ["position", "n"]
    )
    sparse_counts = pa.ListArray.from_arrays(read_counts["n"].offsets, sparse_counts)
    headers = pa.concat_arrays([feature_ids.cast(taxa.type), *taxa.chunks])
    headers = pa.ListArray.from_arrays([0, len(feature_ids), len(headers)], headers)

    # Only the first part keeps the header lines.
    line_offset = packed_inputs["part"][0].as_py() * part_size
    num_lines = _HEADER_LINES + len(read_counts)
    lines_to_skip = _HEADER_LINES if line_offset else 0
    lines = {
        _RUN_COLUMN: pa.repeat(packed_inputs[_RUN_COLUMN][0], num_lines),
        "line_no": np.arange(1, num_lines + 1) + line_offset - lines_to_skip,
        "label": pa.concat_arrays(
            [
                pa.array(["sample_id", TAXONOMY_LABEL], taxa.type),
                read_counts["sample_id"],
            ]
        ),
        "width": np.full(num_lines, len(feature_ids), np.int32),
        "titles": pa.concat_arrays([headers, pa.nulls(len(read_counts), headers.type)]),
        "filled": pa.concat_arrays(
            [pa.nulls(_HEADER_LINES, sparse_counts.type), sparse_counts]
        ),
    }
    return pa.table(lines).slice(lines_to_skip)


def _with_file_status(files: DataFrame) -> DataFrame:
    """Add each file's non-empty ``lines``, split ``header`` and ``second_line``, ``status`` and ``has_taxonomy``."""
    files = with_columns_evaluated_once(
        files, {"lines": F.array_remove(F.split("file_text", r"\r?\n"), "")}
    )
    files = with_columns_evaluated_once(
        files,
        {
            "header": F.split(F.get("lines", 0), "\t"),
            "second_line": F.split(F.get("lines", 1), "\t"),
        },
    )
    num_columns = F.array_size("header")
    status = (
        F.when(F.isnull("header"), "empty")
        .when(F.get("header", 0) != "sample_id", "wrong_header")
        .when(
            F.exists(
                "lines", lambda line: count_occurrences(line, "\t") >= num_columns
            ),
            "line_too_long",
        )
        .otherwise("ok")
    )
    # Treat a short line as padded with empty cells, which are not valid counts and so indicate a taxonomy row.
    has_taxonomy = (F.array_size("second_line") < num_columns) | contains_taxon_names(
        F.slice("second_line", 2, num_columns)
    )
    return with_columns_evaluated_once(
        files,
        {"status": status, "has_taxonomy": F.coalesce(has_taxonomy, F.lit(False))},
    )


def _replace_tabs_and_newlines(cell: Column) -> Column:
    return F.regexp_replace(cell, r"[\t\r\n]", " ")


def _format_header_cells() -> Column:
    """Format a line's ``titles`` as tab-prefixed cells."""
    return F.concat_ws(
        "\t", F.lit(""), F.transform("titles", _replace_tabs_and_newlines)
    )


def _format_dense_counts() -> Column:
    """Format a line's sparse ``filled`` counts as ``width`` tab-prefixed cells, filling the gaps with zeros."""

    def format_with_preceding_zeros(cell: Column, index: Column) -> Column:
        previous_position = F.coalesce(
            F.get("filled", index - 1)["position"], F.lit(-1)
        )
        zeros = F.repeat(F.lit("\t0"), cell["position"] - previous_position - 1)
        return F.concat(zeros, F.lit("\t"), cell["n"].cast("string"))

    trailing_zeros = F.repeat(
        F.lit("\t0"), F.col("width") - F.element_at("filled", -1)["position"] - 1
    )
    return F.concat(
        F.array_join(F.transform("filled", format_with_preceding_zeros), ""),
        trailing_zeros,
    )
