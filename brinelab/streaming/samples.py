"""Streaming jobs for raw sample records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brinelab.functions.times import month_label, period_start
from brinelab.operators import validation
from brinelab.operators.cleaning import (
    COLLECTION_TIME_COLUMN,
    MEASUREMENTS,
    clean_samples,
)
from brinelab.operators.quality import MIN_VALID_FRACTION
from brinelab.sources.commits import CommitTable
from brinelab.streaming.job import StreamJob, build_upsert_job


def validate_arrivals(
    raw_samples: DataFrame, images: DataFrame, folder: str
) -> StreamJob:
    """Append valid rows to ``cleaned`` and invalid rows, with failure reasons, to ``quarantine``. ``images`` is static."""
    cleaned, quarantine = [
        CommitTable(raw_samples.sparkSession, f"{folder}/{name}")
        for name in ("cleaned", "quarantine")
    ]

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        validated = validation.validate(batch, images, flag_duplicates=False).persist()
        try:
            cleaned.commit(validated.filter("is_valid"), batch_id)
            quarantine.commit(validated.filter("NOT is_valid"), batch_id)
        finally:
            validated.unpersist()

    def read_result() -> DataFrame:
        return cleaned.read().unionByName(quarantine.read())

    return StreamJob(
        clean_samples(raw_samples),
        folder,
        [cleaned, quarantine],
        write_batch,
        read_result,
    )


def weekly_gate(
    raw_samples: DataFrame, folder: str, threshold: float = MIN_VALID_FRACTION
) -> StreamJob:
    """Track the fraction of valid rows per arrival week and whether it meets the threshold."""
    validated = clean_samples(raw_samples).withColumn("is_valid", validation.is_valid())
    weekly_counts = validation.row_counts(
        validated, period_start("received_at", "week").alias("week_start")
    )
    return build_upsert_job(
        weekly_counts.withColumn("passed", F.col("valid_fraction") >= threshold),
        folder,
        "week_start",
    )


def latest_versions(raw_samples: DataFrame, folder: str) -> StreamJob:
    """Track the most recently received valid row and the valid row count for each sample ID."""
    latest = F.max(
        F.struct(
            "received_at", "row_no", COLLECTION_TIME_COLUMN, *MEASUREMENTS, "species"
        )
    )
    per_sample = (
        _get_valid_samples(raw_samples)
        .groupBy("sample_id")
        .agg(latest.alias("newest"), F.count("*").alias("row_count"))
    )
    latest_columns = [
        f"newest.{name}"
        for name in (
            COLLECTION_TIME_COLUMN,
            *MEASUREMENTS,
            "species",
            "row_no",
            "received_at",
        )
    ]
    current = per_sample.selectExpr(
        "sample_id", *latest_columns, "row_count", "row_count > 1 AS duplicate_id"
    )
    return build_upsert_job(current, folder, "sample_id")


def monthly_species_counts(
    raw_samples: DataFrame, folder: str, late_days: int = 30
) -> StreamJob:
    """Count valid samples and late arrivals (over ``late_days`` after collection) by collection month and species."""
    is_late = F.expr(
        f"received_at - {COLLECTION_TIME_COLUMN} > INTERVAL {late_days:d} DAYS"
    )
    monthly_counts = (
        _get_valid_samples(raw_samples)
        .groupBy(
            month_label(COLLECTION_TIME_COLUMN).alias("collection_month"), "species"
        )
        .agg(
            F.count("*").alias("samples"),
            F.count_if(is_late).alias("late_samples"),
            F.max("received_at").alias("last_received_at"),
        )
    )
    return build_upsert_job(monthly_counts, folder, "collection_month", "species")


def _get_valid_samples(raw_samples: DataFrame) -> DataFrame:
    return validation.filter_valid(clean_samples(raw_samples))
