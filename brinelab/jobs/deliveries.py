"""Load delivered files into tables in a new folder. Invalid files are recorded and skipped without failing the load."""

import logging

from pyspark.sql import DataFrame

from brinelab.operators import grid_files, matrix_files, sample_files
from brinelab.scratch import checkpoint
from brinelab.sources.records import write_table

log = logging.getLogger(__name__)

VALID_RECORDS = "valid_records"
INVALID_RECORDS = "invalid_records"
COUNTS = "counts"
GRID = "grid"
REJECTED_FILES = "rejected_files"


def load_sample_sheets(files: DataFrame, output_dir: str) -> DataFrame:
    """Write the valid and quarantined records of CSV deliveries, and return the union of the written tables."""
    records = checkpoint(sample_files.parse_sample_records(files))
    _write_rejected_files(sample_files.check(files).drop("records"), output_dir)
    valid_df = write_table(records.filter("is_valid"), f"{output_dir}/{VALID_RECORDS}")
    return valid_df.unionByName(
        write_table(records.filter("NOT is_valid"), f"{output_dir}/{INVALID_RECORDS}")
    )


def load_count_matrices(files: DataFrame, output_dir: str) -> DataFrame:
    """Write the positive counts of TSV matrices as one long-format table, and return it."""
    _write_rejected_files(matrix_files.validate_files(files), output_dir)
    return write_table(matrix_files.parse_long_counts(files), f"{output_dir}/{COUNTS}")


def load_grids(files: DataFrame, output_dir: str) -> DataFrame:
    """Write NetCDF fields as one long-format table, and return it. All skipped files and variables are recorded."""
    _write_rejected_files(grid_files.find_decode_issues(files), output_dir)
    return write_table(grid_files.decode_field_rows(files), f"{output_dir}/{GRID}")


def _write_rejected_files(statuses: DataFrame, output_dir: str) -> None:
    path = f"{output_dir}/{REJECTED_FILES}"
    if rejected_count := write_table(
        statuses.filter("status != 'ok'").hint("rebalance"), path
    ).count():
        log.warning(
            "%d files or variables were rejected; they are listed in %s",
            rejected_count,
            path,
        )
