"""First ETL job: clean and validate the raw samples, quarantine invalid rows, and record provenance."""

import logging
import platform
import uuid
from collections import Counter
from datetime import UTC, datetime

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

import brinelab
from brinelab.jobs import layout, published
from brinelab.jobs.layout import EtlFolder
from brinelab.operators import quality, taxonomy, validation
from brinelab.operators.cleaning import clean_samples
from brinelab.operators.matrix import drop_taxonomy_row
from brinelab.sources import inputs, records

log = logging.getLogger(__name__)

PROVENANCE_SCHEMA = (
    "job string, finished_at timestamp, versions map<string, string>, total_rows bigint, valid_rows bigint, "
    "invalid_rows bigint, valid_fraction double, reason_counts map<string, bigint>"
)


def run_ingest(
    raw_samples: DataFrame,
    folder: EtlFolder,
    images: DataFrame | None = None,
    matrix: DataFrame | None = None,
    checklist: DataFrame | None = None,
    table_name: str | None = None,
    quality_gate: quality.Gate = quality.Gate(),
) -> int:
    """Overwrite the cleaned and quarantined samples in ``folder``, and return the quality gate's exit status.

    Pass ``images`` to check image references, ``checklist`` to reconcile species names, and ``table_name``
    to publish the valid samples. The quality gate runs last, so a rejected load can be inspected.
    """
    validated_df = validation.validate(clean_samples(raw_samples), images).persist()
    run_metadata = {"job": "ingest_samples", "run_id": uuid.uuid4().hex}
    try:
        stats = _compute_validation_stats(validated_df)
        # This write invalidates the previous run's outputs. Only a completed run has ``finished_at``.
        records.write_report(folder.spark, folder.path(layout.PROVENANCE), run_metadata)
        valid_df, invalid_df = [
            validated_df.filter(condition).drop("is_valid")
            for condition in ("is_valid", "NOT is_valid")
        ]
        records.write_csv(valid_df, folder.path(layout.CLEANED), "overwrite")
        records.write_csv(invalid_df, folder.path(layout.QUARANTINED), "overwrite")
        log.info("%(valid_rows)d of %(total_rows)d rows are valid", stats)

        _log_matrix_overlap(valid_df, matrix)
        if checklist is not None:
            save_taxon_map(valid_df, checklist, folder)
        if table_name:
            published.publish(valid_df, folder, table_name)
    finally:
        validated_df.unpersist()

    provenance = {
        **run_metadata,
        "finished_at": datetime.now(UTC).isoformat(),
        "versions": {
            "brinelab": brinelab.__version__,
            "spark": folder.spark.version,
            "python": platform.python_version(),
        },
        **stats,
    }
    records.write_report(folder.spark, folder.path(layout.PROVENANCE), provenance)
    _, exit_status = quality_gate.decide(stats["valid_fraction"])
    return exit_status


def save_taxon_map(samples: DataFrame, checklist: DataFrame, folder: EtlFolder) -> None:
    """Reconcile the samples' species names against the checklist and overwrite the saved taxon map."""
    records.write_json(
        taxonomy.reconcile_species(samples, checklist),
        folder.path(layout.TAXON_MAP),
        "overwrite",
    )
    records.write_report(
        folder.spark, folder.path(layout.TAXON_MAP_ORIGIN), folder.run_stamp()
    )


def try_read_matrix(spark: SparkSession, path: str) -> DataFrame | None:
    """Read the count matrix, or log a warning and return None if it is unreadable. It is optional for ingest."""
    try:
        return inputs.open_matrix(spark, path)
    except (FileNotFoundError, Py4JJavaError, PySparkException) as error:
        log.warning("The count matrix cannot be read: %s", error)
        return None


def _compute_validation_stats(validated_df: DataFrame) -> dict:
    """Count rows and failure reasons in one pass over two columns, collecting one row per set of failed rules."""
    validity_counts = Counter()
    reason_counts = Counter()
    for is_valid, invalid_reasons, row_count in (
        validated_df.groupBy("is_valid", "invalid_reasons").count().collect()
    ):
        validity_counts[is_valid] += row_count
        reason_counts.update(
            {reason: row_count for reason in invalid_reasons.split(";") if reason}
        )
    return {
        "total_rows": validity_counts.total(),
        "valid_rows": validity_counts[True],
        "invalid_rows": validity_counts[False],
        "valid_fraction": validity_counts[True] / max(validity_counts.total(), 1),
        "reason_counts": dict(sorted(reason_counts.items())),
    }


def _log_matrix_overlap(valid_df: DataFrame, matrix: DataFrame | None) -> None:
    """Log how many valid sample IDs are in the matrix. Matrix errors only warn here; integration fails on them."""
    if matrix is None or "sample_id" not in matrix.columns:
        log.warning(
            "There is no count matrix with a sample_id column to compare the samples with"
        )
        return
    try:
        shared_id_count = (
            quality.id_overlap(valid_df, {"matrix": drop_taxonomy_row(matrix)})
            .first()
            .shared_ids
        )
    except (Py4JJavaError, PySparkException) as error:
        log.warning("The count matrix cannot be read: %s", error)
    else:
        log.info(
            "The count matrix has rows for %d of the valid sample ids", shared_id_count
        )
