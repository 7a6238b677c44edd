"""Join streams of samples and photos, regardless of arrival order.

A photo may arrive years after its sample, and a third of all samples may reference the same placeholder. A
stream-stream join would have unbounded state, with every row for that hot key in a single partition.
Instead, each side is stored in a table bucketed by image name, and each micro-batch is joined only to the
buckets that contain its join keys.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brinelab.functions.text import base_name
from brinelab.functions.times import seconds_between
from brinelab.operators.cleaning import clean_samples
from brinelab.operators.joins import lookup_join
from brinelab.operators.ranking import first_per_group
from brinelab.operators.validation import filter_valid
from brinelab.scratch import checkpoint
from brinelab.sources.commits import BucketedCommitTable
from brinelab.streaming.job import StreamJob

_SAMPLE_COLUMNS = ("row_no", "sample_id", "image_name", "received_at")


def match_photos(raw_samples: DataFrame, images: DataFrame, folder: str) -> StreamJob:
    """Track the match status, availability time and wait time of each valid sample that references a photo."""
    spark = raw_samples.sparkSession
    photos = BucketedCommitTable(
        spark, f"{folder}/photos", "image_name", _get_earliest_uploads
    )
    matches = BucketedCommitTable(
        spark, f"{folder}/matches", "image_name", _get_earliest_matches
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch = checkpoint(batch)
        new_photos = _get_earliest_uploads(batch.filter("row_no IS NULL"))
        new_samples = batch.dropna(subset="row_no")
        photos.commit(new_photos, batch_id)
        updates = lookup_join(
            new_samples.select(*_SAMPLE_COLUMNS),
            _get_earliest_uploads(photos.changes_for(new_samples)),
            "image_name",
        )
        if batch_id:
            unmatched = (
                matches.changes_for(new_photos, before=batch_id)
                .filter("modified_at IS NULL")
                .select(*_SAMPLE_COLUMNS)
            )
            updates = updates.unionByName(
                lookup_join(unmatched, new_photos, "image_name", "inner")
            )
        matches.commit(updates, batch_id)

    def read_result() -> DataFrame:
        image_found = F.isnotnull("modified_at")
        available_at = F.when(image_found, F.greatest("received_at", "modified_at"))
        return matches.read().select(
            "row_no",
            "sample_id",
            "image_name",
            image_found.alias("image_found"),
            available_at.alias("available_at"),
            seconds_between(F.col("received_at"), available_at).alias("wait_seconds"),
        )

    samples = (
        filter_valid(clean_samples(raw_samples))
        .withColumn("image_name", base_name("image_ref"))
        .dropna(subset="image_name")
    )
    uploads = images.selectExpr("file_name AS image_name", "modified_at")
    events = samples.select(*_SAMPLE_COLUMNS).unionByName(
        uploads, allowMissingColumns=True
    )
    return StreamJob(events, folder, [photos, matches], write_batch, read_result)


def _get_earliest_uploads(uploads: DataFrame) -> DataFrame:
    return uploads.groupBy("image_name").agg(F.min("modified_at").alias("modified_at"))


def _get_earliest_matches(rows: DataFrame) -> DataFrame:
    return first_per_group(rows, ["row_no"], [F.asc_nulls_last("modified_at")])
