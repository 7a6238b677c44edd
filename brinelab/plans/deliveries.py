"""Queries that validate, ingest and merge delivered CSV, TSV and NetCDF files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brinelab.functions.times import timestamp_ntz_literal
from brinelab.jobs import deliveries
from brinelab.jobs.merges import CurrentSamples, StoredAbundances
from brinelab.operators import grid_files, matrix_files, sample_files
from brinelab.plans.collection import CUTOFF, Collection
from brinelab.scratch import scratch_path


def check_sample_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each delivered CSV file is well-formed and has the required columns."""
    return sample_files.check(Collection(spark, data_dir)["sample_files"])


def ingest_sample_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the well-formed CSV deliveries and return their valid and quarantined records."""
    files = Collection(spark, data_dir)["sample_files"]
    return deliveries.load_sample_sheets(files, scratch_path(spark, "sheets")).drop(
        "delivered_at"
    )


def upsert_sample_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert delivered corrections and new samples into the current samples table."""
    data = Collection(spark, data_dir)
    target = CurrentSamples(spark, scratch_path(spark, "current-samples"))
    target.start(data.valid_samples())
    target.merge(data["sample_files"])
    return target.read()


def ingest_matrix_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the well-formed TSV matrices into one long-format table of positive counts."""
    return deliveries.load_count_matrices(
        Collection(spark, data_dir)["matrix_files"], scratch_path(spark, "matrices")
    )


def matrix_taxonomy_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where the taxonomy rows of delivered matrices conflict with each other or with the feature list."""
    data = Collection(spark, data_dir)
    return matrix_files.taxonomy_audit(data["matrix_files"], data["asv_taxonomy"])


def merge_count_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Idempotently merge matrices into the stored abundances: first those delivered before the cutoff, then all."""
    data = Collection(spark, data_dir)
    target = StoredAbundances(spark, scratch_path(spark, "abundances"))
    target.start(data["asv_counts"])
    target.merge(
        data["matrix_files"].filter(
            F.col("delivered_at") < timestamp_ntz_literal(CUTOFF)
        )
    )
    target.merge(data["matrix_files"])
    return target.read()


def env_file_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the variables, dimensions and shapes in each NetCDF file, or the reason none were found."""
    return grid_files.catalog(Collection(spark, data_dir)["env_files"])


def ingest_env_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the NetCDF files into a long-format table and return the variables indexed only by time and position."""
    fields = deliveries.load_grids(
        Collection(spark, data_dir)["env_files"], scratch_path(spark, "grids")
    )
    return grid_files.filter_surface_fields(fields)
