"""Streaming jobs for feature counts and grid values."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brinelab.operators.abundance import filter_detections, diversity
from brinelab.operators.grid import rolling_stats
from brinelab.operators.packing import pack, unpack
from brinelab.sources.commits import CommitTable, BucketedCommitTable, latest_by_key
from brinelab.streaming.job import StreamJob, build_upsert_job


def track_diversity(counts: DataFrame, folder: str) -> StreamJob:
    """Update each sample's diversity as new counts arrive.

    Diversity cannot be updated from its previous value alone. Each micro-batch therefore appends its summed read
    counts to the ``abundances`` table, and the affected samples are recomputed from their buckets in that table.
    """
    abundances = BucketedCommitTable(
        counts.sparkSession, f"{folder}/abundances", "sample_id", _sum_counts
    )
    current = CommitTable(
        counts.sparkSession, f"{folder}/current", latest_by_key("sample_id")
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        abundances.commit(_sum_counts(batch), batch_id)
        current.commit(
            abundances.changes_for(batch, summarise=_compute_diversity), batch_id
        )

    return StreamJob(
        filter_detections(counts).drop("asv_table_ref"),
        folder,
        [abundances, current],
        write_batch,
        current.read,
    )


def track_rolling_stats(grid: DataFrame, folder: str, months: int = 3) -> StreamJob:
    """Update each variable's rolling statistics as grid time steps arrive, possibly out of order."""
    return build_upsert_job(
        rolling_stats(grid, months), folder, "var_name", "window_start"
    )


def _sum_counts(counts: DataFrame) -> DataFrame:
    return unpack(pack(counts, ["sample_id"], {"n": "sum", "loaded_at": "max"}))


def _compute_diversity(counts: DataFrame) -> DataFrame:
    return diversity(_sum_counts(counts), F.max("loaded_at").alias("last_loaded_at"))
