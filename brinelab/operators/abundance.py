"""Sample composition and diversity metrics from long-format counts (``sample_id``, ``asv_id``, ``n``).

Duplicate rows are summed first, in a shuffle keyed by both sample and feature. After that, even a
control sample sequenced in every run has at most one row per feature, which bounds the size of the
per-sample windows and arrays here and in downstream modules.
"""

import hashlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brinelab.functions.numeric import detection_probability, shannon, simpson
from brinelab.functions.text import quoted
from brinelab.operators.joins import lookup_join
from brinelab.operators.packing import is_packed, pack
from brinelab.operators.projection import with_columns_evaluated_once
from brinelab.operators.ranking import top_n_per_group
from brinelab.scratch import checkpoint

TOP_FEATURES = 15
RAREFACTION_READS = 1000
UNASSIGNED = "unassigned"
BLANK_PREFIX = "BLANK-"
DIVERSITY = ("shannon_diversity", "simpson_diversity", "asv_count", "total_count")

# Diversity indices within this tolerance are treated as the same value computed from different counts.
INDEX_RESOLUTION = 1e-12


def filter_detections(counts: DataFrame) -> DataFrame:
    """Keep rows with a positive count and non-null sample and feature IDs."""
    return counts.filter("n > 0 AND sample_id IS NOT NULL AND asv_id IS NOT NULL")


def filter_detections_with_run(counts: DataFrame) -> DataFrame:
    """Keep detections with a non-null sequencing run (``asv_table_ref``)."""
    return filter_detections(counts).filter("asv_table_ref IS NOT NULL")


def abundances(counts: DataFrame, packed: bool = False) -> DataFrame:
    """Sum positive read counts ``n`` by sample and feature; if ``packed``, return one row of arrays per sample."""
    if packed:
        return pack(filter_detections(counts), ["sample_id"])
    return (
        filter_detections(counts)
        .groupBy("sample_id", "asv_id")
        .agg(F.sum("n").alias("n"))
    )


def aggregate_abundances_by_run(counts: DataFrame, packed: bool = False) -> DataFrame:
    """Aggregate abundances per sequencing run (``asv_table_ref``); if ``packed``, as arrays per run and sample."""
    if packed:
        return pack(filter_detections_with_run(counts), ["asv_table_ref", "sample_id"])
    return (
        filter_detections_with_run(counts)
        .groupBy("asv_table_ref", "sample_id", "asv_id")
        .agg(F.sum("n").alias("n"))
    )


def subtract_blank_background(
    counts: DataFrame, blank_prefix: str = BLANK_PREFIX
) -> DataFrame:
    """Subtract lab contamination, returning ``n_raw``, ``n_removed`` and ``n_clean`` per sample and feature.

    Blanks are negative controls, identified by ID prefix. Within each run, a feature's maximum count in any blank
    is subtracted from every non-blank sample, clamping at zero. Counts without a run are unchanged.
    """
    join_keys = ["asv_table_ref", "asv_id"]
    reads = (
        filter_detections(counts)
        .groupBy(*join_keys, "sample_id")
        .agg(F.sum("n").alias("n"))
    )
    is_blank = F.col("sample_id").startswith(blank_prefix)
    background = (
        reads.filter(is_blank)
        .dropna()
        .groupBy(join_keys)
        .agg(F.max("n").alias("background"))
    )
    return (
        lookup_join(reads.filter(~is_blank), background, join_keys)
        .groupBy("sample_id", "asv_id")
        .agg(
            F.sum("n").alias("n_raw"),
            F.sum(F.least("n", F.zeroifnull("background"))).alias("n_removed"),
        )
        .withColumn("n_clean", F.expr("n_raw - n_removed"))
    )


def sum_packed_reads() -> Column:
    """Return an expression for the total read count of a packed row."""
    return F.expr("aggregate(n, n[0] * 0, (so_far, reads) -> so_far + reads)")


def with_relative_abundance(abundance: DataFrame) -> DataFrame:
    """Add ``sample_total`` (total reads) and each row's ``share`` of it; ``share`` is an array for packed rows."""
    if is_packed(abundance):
        with_totals = with_columns_evaluated_once(
            abundance, {"sample_total": sum_packed_reads()}
        )
        return with_columns_evaluated_once(
            with_totals,
            {"share": F.expr("transform(n, reads -> reads / sample_total)")},
        )
    total = F.sum("n").over(Window.partitionBy("sample_id"))
    return abundance.withColumn("sample_total", total).withColumn(
        "share", F.expr("n / sample_total")
    )


def diversity(abundance: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute Shannon and Simpson diversity, richness and total reads per sample, plus any extra aggregates."""
    return abundance.groupBy("sample_id").agg(
        shannon("n").alias("shannon_diversity"),
        simpson("n").alias("simpson_diversity"),
        F.count("*").alias("asv_count"),
        F.sum("n").alias("total_count"),
        *extra_aggs,
    )


def with_row_diversity(wide_df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Add the ``DIVERSITY`` columns from each row's positive counts, without a shuffle; null if there are none."""
    counts = F.expr(f"CAST(array({', '.join(map(quoted, features))}) AS array<bigint>)")
    positive_counts = F.sort_array(F.filter(counts, lambda n: n > 0))
    df = with_columns_evaluated_once(
        wide_df, {"_reads": F.when(F.array_max(counts) > 0, positive_counts)}
    )
    df = with_columns_evaluated_once(
        df, {"_total": F.expr("aggregate(_reads, 0D, (sum, n) -> sum + n)")}
    )
    metric_exprs = (
        "aggregate(_reads, 0D, (sum, n) -> sum + n / _total * ln(_total / n))",
        "1 - aggregate(_reads, 0D, (sum, n) -> sum + pow(n / _total, 2))",
        "bigint(array_size(_reads))",
        "aggregate(_reads, 0L, (sum, n) -> try_add(sum, n))",
    )
    return df.withColumns(dict(zip(DIVERSITY, map(F.expr, metric_exprs)))).drop(
        "_reads", "_total"
    )


def top_features(abundance: DataFrame, limit: int = TOP_FEATURES) -> DataFrame:
    """Return each sample's most abundant features, with percentages relative to those features only."""
    top_df = top_n_per_group(
        abundance, ["sample_id"], [F.desc("n"), "asv_id"], limit, "feature_rank"
    )
    percent = F.col("n") / F.sum("n").over(Window.partitionBy("sample_id")) * 100
    return top_df.select(
        "sample_id",
        "feature_rank",
        "asv_id",
        "n",
        (F.rint(percent * 100) / 100).alias("relative_abundance"),
    )


def top_feature_profile(abundance: DataFrame, limit: int = TOP_FEATURES) -> DataFrame:
    """Compute diversity and min/max counts over each sample's most abundant features only."""
    return diversity(
        top_features(abundance, limit),
        F.max("n").alias("max_count"),
        F.min("n").alias("min_count"),
    )


def with_taxa(df: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Add the ``taxon`` of each row's feature, defaulting to ``UNASSIGNED``."""
    return lookup_join(df, taxonomy.select("asv_id", "taxon"), "asv_id").fillna(
        {"taxon": UNASSIGNED}
    )


def taxon_abundance(abundance: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Compute feature count, total reads and read share per sample and taxon."""
    by_taxon = (
        with_taxa(abundance, taxonomy)
        .groupBy("sample_id", "taxon")
        .agg(F.count("*").alias("asv_count"), F.sum("n").alias("total_count"))
    )
    sample_total = F.sum("total_count").over(Window.partitionBy("sample_id"))
    return by_taxon.withColumn("read_share", F.col("total_count") / sample_total)


def feature_prevalence(abundance: DataFrame) -> DataFrame:
    """Compute each feature's prevalence, mean share across all samples, and sample with the highest count."""
    feature_stats = checkpoint(
        with_relative_abundance(abundance)
        .groupBy("asv_id")
        .agg(
            F.count("*").alias("samples"),
            F.sum("n").alias("total_count"),
            F.sum("share").alias("summed_share"),
            F.min(F.struct(-F.col("n"), "sample_id"))["sample_id"].alias(
                "top_sample_id"
            ),
        )
    )
    # Each sample's shares sum to 1, so the grand total gives the sample count without another pass.
    sample_count = feature_stats.agg(F.rint(F.sum("summed_share"))).scalar()
    return feature_stats.select(
        "asv_id",
        "samples",
        (F.col("samples") / sample_count).alias("prevalence"),
        "total_count",
        (F.col("summed_share") / sample_count).alias("mean_share"),
        "top_sample_id",
    )


def rarefied_richness(
    abundance: DataFrame, reads: int = RAREFACTION_READS
) -> DataFrame:
    """Compute each sample's expected richness at a depth of ``reads``; null for samples with fewer reads."""
    total = F.col("sample_total")
    probability = F.when(
        total >= reads, detection_probability(F.col("n"), total, reads)
    )
    return (
        with_relative_abundance(abundance)
        .groupBy("sample_id")
        .agg(
            F.count("*").alias("asv_count"),
            F.sum("n").alias("total_count"),
            F.sum(probability).alias("expected_richness"),
        )
    )


def rarefy(
    abundance: DataFrame, reads: int = RAREFACTION_READS, seed: int = 0
) -> DataFrame:
    """Subsample each sample to ``reads`` reads without replacement (``n_drawn``), dropping samples with fewer.

    A sample's result depends only on the seed, its ID and its abundances, so it is deterministic
    across retries and partitionings.
    """

    def subsample_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _subsample_reads(batch["sample_id"], batch["features"], reads, seed)

    profiles = abundance.groupBy("sample_id").agg(
        F.sort_array(F.collect_list(F.struct("asv_id", "n"))).alias("features"),
        F.sum("n").alias("total"),
    )
    eligible_profiles = profiles.filter(F.col("total") >= reads)
    return eligible_profiles.mapInArrow(
        subsample_batches, "sample_id string, asv_id string, n bigint, n_drawn bigint"
    )


def _subsample_reads(
    sample_ids: pa.Array, profiles: pa.ListArray, reads: int, seed: int
) -> pa.RecordBatch:
    """Draw random read positions per sample and bin them by feature using cumulative read counts."""
    asv_ids, counts = profiles.flatten().flatten()
    read_counts = counts.to_numpy()
    sampled_counts = np.zeros_like(read_counts)
    offsets = np.concatenate([[0], np.cumsum(profiles.value_lengths().to_numpy())])
    for sample_id, start, end in zip(sample_ids.to_pylist(), offsets, offsets[1:]):
        rng = np.random.default_rng(
            [seed, int.from_bytes(hashlib.sha256(sample_id.encode()).digest())]
        )
        cumulative_counts = read_counts[start:end].cumsum()
        positions = np.sort(
            rng.choice(cumulative_counts[-1], reads, replace=False, shuffle=False)
        )
        sampled_counts[start:end] = np.diff(
            positions.searchsorted(cumulative_counts), prepend=0
        )
    repeated_ids = sample_ids.take(
        np.repeat(np.arange(len(sample_ids)), np.diff(offsets))
    )
    batch = pa.record_batch(
        {
            "sample_id": repeated_ids,
            "asv_id": asv_ids,
            "n": counts,
            "n_drawn": sampled_counts,
        }
    )
    return batch.filter(sampled_counts > 0)
