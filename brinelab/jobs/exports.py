"""Export data for other tools. Exports are written to a new folder and never overwrite an existing one."""

from pyspark.sql import DataFrame

from brinelab.operators.joins import broadcast_if_small, lookup_join
from brinelab.operators.matrix_files import LINES_PER_PART, build_matrix_lines
from brinelab.sources import records, run_folders

ROW_WRITERS = {"csv": records.write_csv, "json": records.write_json}


def export_rows(df: DataFrame, path: str, file_format: str = "csv") -> None:
    """Write a DataFrame as CSV or JSON Lines."""
    if file_format not in ROW_WRITERS:
        raise ValueError(
            f"Unknown export format {file_format!r}; choose one of {sorted(ROW_WRITERS)}"
        )
    ROW_WRITERS[file_format](df, path)


def export_matrices(
    counts: DataFrame,
    taxonomy: DataFrame,
    path: str,
    lines_per_part: int = LINES_PER_PART,
) -> DataFrame:
    """Write each sequencing run as a TSV matrix in the folder ``run=<name>``, and return the written lines.

    Each matrix is a single file unless it exceeds ``lines_per_part`` lines, in which case several tasks may write it.
    Concatenating the part files in name order gives the full matrix, which is how the loaders read them.
    """
    run_folders.write_lines(build_matrix_lines(counts, taxonomy, lines_per_part), path)
    runs = counts.select("asv_table_ref").distinct()
    run_lookup = broadcast_if_small(
        runs.withColumn("run", run_folders.folder_name("asv_table_ref"))
    )
    written_lines = lookup_join(
        run_folders.read_lines(counts.sparkSession, path), run_lookup, "run"
    )
    return written_lines.select("asv_table_ref", "line_no", "line_text")
