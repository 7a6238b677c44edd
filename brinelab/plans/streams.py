"""Streaming jobs, each run over all data currently available in its source tables."""

from pyspark.sql import DataFrame, SparkSession

from brinelab.scratch import scratch_path
from brinelab.sources.tables import read_table, stream_table
from brinelab.streaming import measurements, photos, samples


def stream_validate_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate samples as they arrive, and return the union of the cleaned and quarantine tables."""
    sample_stream = stream_table(spark, data_dir, "samples_raw")
    images = read_table(spark, data_dir, "image_files")
    validated_df = samples.validate_arrivals(
        sample_stream, images, scratch_path(spark, "stream")
    ).catch_up()
    value_columns = (
        "collection_date_parsed",
        "latitude",
        "longitude",
        "depth_m",
        "species",
    )
    return validated_df.select(
        "row_no", "sample_id", *value_columns, "invalid_reasons", "is_valid"
    )


def stream_acceptance_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of valid rows per arrival week, and check it against the acceptance threshold."""
    sample_stream = stream_table(spark, data_dir, "samples_raw")
    return samples.weekly_gate(sample_stream, scratch_path(spark, "stream")).catch_up()


def stream_latest_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the latest record for each sample ID as corrections arrive, flagging duplicate IDs."""
    sample_stream = stream_table(spark, data_dir, "samples_raw")
    return samples.latest_versions(
        sample_stream, scratch_path(spark, "stream")
    ).catch_up()


def stream_monthly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count samples per collection month and species, updating the counts as late data arrives."""
    sample_stream = stream_table(spark, data_dir, "samples_raw")
    return samples.monthly_species_counts(
        sample_stream, scratch_path(spark, "stream")
    ).catch_up()


def stream_sample_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the sample and image streams, including samples that have no matching image yet."""
    sample_stream = stream_table(spark, data_dir, "samples_raw")
    image_stream = stream_table(spark, data_dir, "image_files")
    return photos.match_photos(
        sample_stream, image_stream, scratch_path(spark, "stream")
    ).catch_up()


def stream_sample_diversity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each sample's diversity as counts from new sequencing runs arrive."""
    count_stream = stream_table(spark, data_dir, "asv_counts")
    return measurements.track_diversity(
        count_stream, scratch_path(spark, "stream")
    ).catch_up()


def stream_grid_rolling_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute three-month rolling statistics per variable, allowing grid time steps to arrive out of order."""
    grid_stream = stream_table(spark, data_dir, "env_grid")
    return measurements.track_rolling_stats(
        grid_stream, scratch_path(spark, "stream")
    ).catch_up()
