"""Thumbnail generation and storage."""

import logging
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brinelab.operators import images as imaging
from brinelab.operators.joins import filter_unseen_files
from brinelab.sources import filesystem

log = logging.getLogger(__name__)

_SCHEMA = f"file_name string, status string, {imaging.THUMBNAIL_FIELDS}, error string, run_no int"


class ThumbnailStore:
    """PNG thumbnails keyed by source file name, with a log of every processing attempt.

    The store is a Parquet table partitioned by run, because billions of small files would overwhelm
    any file system. It is append-only, and runs must not execute concurrently.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def attempts(self) -> DataFrame:
        """Return one row per run and attempted file. ``run_no`` starts at 1."""
        return self.spark.read.schema(_SCHEMA).parquet(self.path)

    def thumbnails(self) -> DataFrame:
        """Return the successfully generated thumbnails."""
        return self.attempts().filter("status = 'ok'")

    def history(self) -> DataFrame:
        """Return the attempt count, first successful run and stored thumbnail count for each file name."""
        succeeded = F.col("status") == "ok"
        return (
            self.attempts()
            .groupBy("file_name")
            .agg(
                F.count("*").cast("int").alias("attempts"),
                F.min(F.when(succeeded, F.col("run_no"))).alias("made_in_run"),
                F.count_if(succeeded).cast("int").alias("stored"),
            )
        )

    def last_run(self) -> int:
        """Return the latest run number, or 0 for a new store."""
        run_paths = filesystem.glob_paths(self.spark, f"{self.path}/run_no=*")
        return max(
            (int(run_path.rpartition("=")[2]) for run_path in run_paths), default=0
        )

    def update(
        self, images_df: DataFrame, side: int = imaging.THUMBNAIL_SIDE
    ) -> DataFrame:
        """Process every image whose file name has no thumbnail yet, and return this run's attempts."""
        run_no = self.last_run() + 1
        for batch_df in (
            filter_unseen_files(images_df, self.thumbnails())
            if run_no > 1
            else [images_df]
        ):
            writer = imaging.thumbnails(batch_df, side).write.mode("append")
            # Committer v2 publishes each task's output on completion, so an interrupted run keeps its progress.
            writer.option("mapreduce.fileoutputcommitter.algorithm.version", 2).parquet(
                f"{self.path}/run_no={run_no}"
            )

        attempts_df = self.attempts().filter(F.col("run_no") == run_no).drop("run_no")
        if failed_count := attempts_df.filter("status = 'failed'").count():
            log.warning(
                "%d files are not readable photos; their errors are recorded in %s",
                failed_count,
                self.path,
            )
        return attempts_df

    def export(self, output_dir: str) -> int:
        """Export the thumbnails as individual files for web display, and return the number written.

        ``output_dir`` must be an absolute path or a URI that every executor can write to.
        """

        def write_thumbnails(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            output_fs, root = fs.FileSystem.from_uri(output_dir)
            output_fs.create_dir(root)
            for batch in batches:
                for file_name, thumb_bytes in zip(
                    batch["file_name"].to_pylist(), batch["thumb_bytes"]
                ):
                    with output_fs.open_output_stream(
                        f"{root}/{file_name}", compression=None
                    ) as file:
                        file.write(thumb_bytes.as_buffer())
                yield batch.select(["file_name"])

        # Escape slashes in file names to prevent path traversal.
        files_df = self.thumbnails().selectExpr(
            "replace(file_name, '/', '%2F') AS file_name", "thumb_bytes"
        )
        return files_df.mapInArrow(write_thumbnails, "file_name string").count()
