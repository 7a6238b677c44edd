"""Registry of streaming jobs and their input tables."""

from pyspark.sql import SparkSession

from brinelab.sources.tables import read_table, stream_table
from brinelab.streaming import measurements, photos, samples
from brinelab.streaming.job import StreamJob

# Job name -> (factory function, streaming input tables, static input tables).
STREAM_JOBS = {
    "validate": (samples.validate_arrivals, ["samples_raw"], ["image_files"]),
    "weekly-gate": (samples.weekly_gate, ["samples_raw"], []),
    "latest-versions": (samples.latest_versions, ["samples_raw"], []),
    "monthly-counts": (samples.monthly_species_counts, ["samples_raw"], []),
    "photos": (photos.match_photos, ["samples_raw", "image_files"], []),
    "diversity": (measurements.track_diversity, ["asv_counts"], []),
    "rolling-stats": (measurements.track_rolling_stats, ["env_grid"], []),
}


def build_stream_job(
    name: str, spark: SparkSession, data_dir: str, folder: str
) -> StreamJob:
    """Build the named job. Given an earlier run's ``folder``, it resumes from the checkpoint and reads only new files."""
    job_factory, streaming_tables, static_tables = STREAM_JOBS[name]
    streams = [stream_table(spark, data_dir, table) for table in streaming_tables]
    return job_factory(
        *streams,
        *[read_table(spark, data_dir, table) for table in static_tables],
        folder
    )
