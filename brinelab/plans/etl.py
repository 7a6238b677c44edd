"""The ETL jobs, their reports and the exports."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brinelab.functions.times import timestamp_ntz_literal
from brinelab.jobs import (
    acceptance,
    analysis,
    etl,
    exports,
    ingest,
    integrate,
    layout,
    published,
)
from brinelab.jobs.layout import EtlFolder
from brinelab.jobs.refresh import IncrementalUnifiedTable
from brinelab.operators.explorer import SampleFilter
from brinelab.plans.collection import CUTOFF, Collection
from brinelab.scratch import scratch_path
from brinelab.sources import records

_RUN_SUMMARY_SQL = """
    SELECT asv_table_ref, count(*) AS samples, count(DISTINCT sample_id) AS sample_ids,
           count(DISTINCT species) AS species_count, min(collection_date_parsed) AS first_collected,
           max(collection_date_parsed) AS last_collected, avg(depth_m) AS depth_mean
    FROM samples GROUP BY asv_table_ref
"""


def ingest_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and validate the raw samples, and read back the cleaned and quarantined rows."""
    folder = _create_ingested_folder(Collection(spark, data_dir))
    valid_df = folder.samples(layout.CLEANED).withColumn("is_valid", F.lit(True))
    return valid_df.unionByName(
        folder.samples(layout.QUARANTINED).withColumn("is_valid", F.lit(False))
    )


def ingest_provenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ingest job, and return the row and reason counts from its provenance record."""
    folder = _create_ingested_folder(Collection(spark, data_dir))
    provenance = records.read_report(
        spark, folder.path(layout.PROVENANCE), ingest.PROVENANCE_SCHEMA
    )
    return provenance.drop("finished_at", "versions")


def integrate_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the unified table of valid samples, matrix counts and thumbnails, and read it back."""
    return _create_integrated_folder(Collection(spark, data_dir)).unified()


def integration_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the unified table, and return its report of total rows and rows with an image."""
    folder = _create_integrated_folder(Collection(spark, data_dir))
    return records.read_report(
        spark, folder.path(layout.INTEGRATION_REPORT), integrate.REPORT_SCHEMA
    )


def full_etl_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ingest and integration end to end, and return the record count of each output."""
    data = Collection(spark, data_dir)
    folder = _create_etl_folder(spark)
    etl.run_etl(data["samples_raw"], data["asv_matrix"], data["image_files"], folder)
    return etl.count_outputs(folder)


def make_thumbnails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downscale every image to fit 400 by 400 pixels, and report each file's sizes or its error."""
    return (
        _create_etl_folder(spark)
        .thumbnail_store.update(Collection(spark, data_dir)["image_files"])
        .drop("thumb_bytes")
    )


def resume_thumbnails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the thumbnail job up to the cutoff, then twice on all images, and return the run history."""
    images = Collection(spark, data_dir)["image_files"]
    store = _create_etl_folder(spark).thumbnail_store
    for batch_df in (
        images.filter(F.col("modified_at") < timestamp_ntz_literal(CUTOFF)),
        images,
        images,
    ):
        store.update(batch_df)
    return store.history()


def reconcile_species_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each species name against the taxonomic backbone, and return the saved taxon map."""
    data = Collection(spark, data_dir)
    folder = _create_etl_folder(spark)
    ingest.save_taxon_map(data.valid_samples(), data["name_backbone"], folder)
    return folder.taxon_map()


def publish_samples_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the ``samples`` table as of the cutoff, replace it with all valid rows, and read it by name."""
    samples = Collection(spark, data_dir).valid_samples()
    folder = _create_etl_folder(spark)
    for snapshot_df in (
        samples.filter(F.col("received_at") < timestamp_ntz_literal(CUTOFF)),
        samples,
    ):
        published.publish(snapshot_df, folder, etl.SAMPLES_TABLE_NAME)
    return spark.table(etl.SAMPLES_TABLE_NAME)


def query_published_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the valid samples, then summarise each sequencing run in a new session using only the output folder."""
    folder = _create_etl_folder(spark)
    published.publish(
        Collection(spark, data_dir).valid_samples(),
        folder,
        etl.SAMPLES_TABLE_NAME,
        in_catalog=False,
    )
    path = scratch_path(spark, "run-summary")
    published.run_query(folder, _RUN_SUMMARY_SQL).write.parquet(path)
    return spark.read.parquet(path)


def refresh_unified_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the unified table incrementally: samples and images up to the cutoff, then the matrix, then the rest."""
    data = Collection(spark, data_dir)
    table = IncrementalUnifiedTable(spark, scratch_path(spark, "refreshed"))
    raw_samples = data["samples_raw"]
    images = data["image_files"]
    received_before_cutoff, modified_before_cutoff = (
        F.col(name) < timestamp_ntz_literal(CUTOFF)
        for name in ("received_at", "modified_at")
    )
    table.apply(
        raw_samples.filter(received_before_cutoff),
        images=images.filter(modified_before_cutoff),
    )
    table.apply(matrix=data["asv_matrix"])
    table.apply(
        raw_samples.filter(~received_before_cutoff),
        images=images.filter(~modified_before_cutoff),
    )
    return table.read()


def analyse_filtered_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the unified rows, and analyse those from 10 to 200 m collected January 2023 to October 2024."""
    folder = _create_etl_folder(spark)
    folder.save_unified(Collection(spark, data_dir).samples_with_counts())
    sample_filter = SampleFilter(
        depth=(10, 200), collected=(date(2023, 1, 1), date(2024, 10, 31))
    )
    return analysis.run_analysis(
        folder.unified_by_month(), sample_filter, scratch_path(spark, "analysis")
    )


def acceptance_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ETL, then save its acceptance metrics and return them."""
    data = Collection(spark, data_dir)
    folder = _create_etl_folder(spark)
    etl.run_etl(
        data["samples_raw"],
        data["asv_matrix"],
        data["image_files"],
        folder,
        table_name=None,
    )
    acceptance.write_acceptance_report(folder)
    return records.read_report(
        spark, folder.path(layout.ACCEPTANCE_REPORT), acceptance.REPORT_SCHEMA
    )


def acceptance_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ETL, then audit its rows, species names, images and thumbnails, and the environmental grid."""
    data = Collection(spark, data_dir)
    folder = _create_etl_folder(spark)
    raw_samples = data["samples_raw"]
    etl.run_etl(
        raw_samples,
        data["asv_matrix"],
        data["image_files"],
        folder,
        data["name_backbone"],
        table_name=None,
    )
    return acceptance.audit(folder, raw_samples, data["env_grid"])


def export_filtered_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the unified rows from 10 to 200 m, March 2022 to May 2024, as CSV and read them back."""
    sample_filter = SampleFilter(
        depth=(10, 200), collected=(date(2022, 3, 1), date(2024, 5, 31))
    )
    df = _select_export_rows(Collection(spark, data_dir), sample_filter)
    path = scratch_path(spark, "export")
    exports.export_rows(df, path, "csv")
    return records.read_csv(spark, path, df.schema)


def export_filtered_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the unified rows within a bounding box as JSON and read them back with per-record field counts."""
    sample_filter = SampleFilter(latitude=(-30, 45), longitude=(-120, 70.1))
    df = _select_export_rows(Collection(spark, data_dir), sample_filter)
    path = scratch_path(spark, "export")
    exports.export_rows(df, path, "json")
    return records.read_json_with_field_counts(spark, path, df.schema)


def export_count_matrices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one wide TSV count matrix per sequencing run, and return the written lines."""
    data = Collection(spark, data_dir)
    return exports.export_matrices(
        data["asv_counts"], data["asv_taxonomy"], scratch_path(spark, "matrices")
    )


def _create_etl_folder(spark: SparkSession) -> EtlFolder:
    return EtlFolder(spark, scratch_path(spark, "etl"))


def _create_ingested_folder(data: Collection) -> EtlFolder:
    folder = _create_etl_folder(data.spark)
    ingest.run_ingest(
        data["samples_raw"], folder, data["image_files"], data["asv_matrix"]
    )
    return folder


def _create_integrated_folder(data: Collection) -> EtlFolder:
    folder = _create_etl_folder(data.spark)
    samples = data.valid_samples().drop("received_at")
    integrate.run_integration(samples, data["asv_matrix"], data["image_files"], folder)
    return folder


def _select_export_rows(data: Collection, sample_filter: SampleFilter) -> DataFrame:
    return sample_filter.apply(data.samples_with_counts()).drop(
        "received_at", "has_asv"
    )
