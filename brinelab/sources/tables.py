"""Batch and streaming readers for the Parquet tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

# The count matrix, asv_matrix, is omitted: its feature columns vary, so its schema is inferred.
SCHEMAS = {
    "samples_raw": (
        "row_no bigint, sample_id string, collection_date string, latitude string, longitude string, "
        "depth_m string, species string, image_ref string, asv_table_ref string, notes string, "
        "received_at timestamp_ntz"
    ),
    "sample_files": "file_name string, delivered_at timestamp_ntz, file_text string",
    "asv_counts": "sample_id string, asv_id string, n bigint, asv_table_ref string, loaded_at timestamp_ntz",
    "matrix_files": "file_name string, delivered_at timestamp_ntz, file_text string",
    "asv_taxonomy": "asv_id string, taxon string",
    "name_backbone": "taxon_key bigint, taxon_name string, accepted_name string, taxon_rank string, parent_key bigint",
    "image_files": "file_name string, modified_at timestamp_ntz, file_bytes binary",
    "env_grid": "var_name string, step_time timestamp_ntz, lat double, lon double, cell_value double",
    "env_files": "file_name string, file_bytes binary",
}

FILES_PER_BATCH = 1000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a single file or a directory of part files."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(f"{data_dir}/{name}.parquet")


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` as a stream of existing and newly arriving files."""
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # A plain streaming source path must be a directory, but a glob can also match a single file.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")
