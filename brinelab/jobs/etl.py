"""End-to-end ETL pipeline: ingest followed by integration."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brinelab.jobs import layout
from brinelab.jobs.ingest import run_ingest
from brinelab.jobs.integrate import run_integration
from brinelab.jobs.layout import EtlFolder

SAMPLES_TABLE_NAME = "samples"


class JobFailed(RuntimeError):
    """Raised when the named job fails. Downstream jobs are not started."""

    def __init__(self, job: str, cause: Exception):
        super().__init__(f"The job {job} failed: {cause}")
        self.job = job


def run_etl(
    raw_samples: DataFrame,
    matrix: DataFrame,
    images: DataFrame,
    folder: EtlFolder,
    checklist: DataFrame | None = None,
    table_name: str | None = SAMPLES_TABLE_NAME,
) -> None:
    """Run ingest, then run integration on its output. The quality gate only warns.

    Rerunning into the same folder, after a completed or interrupted run, overwrites every output but keeps
    existing thumbnails.
    """
    with _wrap_job_errors("ingest_samples"):
        run_ingest(raw_samples, folder, images, matrix, checklist, table_name)
    with _wrap_job_errors("integrate_samples"):
        run_integration(folder.samples(), matrix, images, folder)


def count_outputs(folder: EtlFolder, table_name: str = SAMPLES_TABLE_NAME) -> DataFrame:
    """Return a single-row DataFrame of record counts for the outputs of a completed run."""

    def count_rows(df: DataFrame, alias: str) -> Column:
        return df.agg(F.count("*")).scalar().alias(alias)

    unified_counts = folder.unified().agg(
        F.count_distinct(F.when(F.col("has_asv"), F.col("sample_id"))).alias(
            "shared_ids"
        ),
        F.count("*").alias("unified_rows"),
        F.count_if("image_available").alias("images_available"),
    )
    counts = unified_counts.select(
        count_rows(folder.samples(layout.CLEANED), "valid_rows"),
        count_rows(folder.samples(layout.QUARANTINED), "invalid_rows"),
        count_rows(folder.spark.table(table_name), "table_rows"),
        "*",
        count_rows(folder.thumbnail_store.thumbnails(), "thumbnails"),
    )
    return counts.selectExpr("valid_rows + invalid_rows AS total_rows", "*")


@contextmanager
def _wrap_job_errors(job_name: str) -> Iterator[None]:
    try:
        yield
    except Exception as error:
        raise JobFailed(job_name, error) from error
