"""Differential abundance testing between two groups of samples."""

import math

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brinelab.operators.abundance import with_relative_abundance
from brinelab.operators.ranking import (
    with_running_min,
    with_row_number,
    with_exclusive_prefix_sum,
)
from brinelab.scratch import checkpoint

DEEP_THRESHOLD_METRES = 200

# The normal approximation is unreliable for probabilities below this threshold.
_MIN_PROBABILITY = 1e-9


def compare_abundance_by_depth(
    samples: DataFrame,
    abundance: DataFrame,
    depth_threshold: float = DEEP_THRESHOLD_METRES,
) -> DataFrame:
    """Run a Mann-Whitney U test on each feature's relative abundance, with tie and false discovery rate correction.

    ``samples`` must have one row per ID. ``auc`` is the probability that a deep sample has a larger share than a
    shallow one, with ties counting as half. Samples without a feature form one tie group at 0 and are counted, not
    materialised. The rest are ranked in range partitions, so a feature present in every sample is not sorted in a
    single task. Returns no rows if either group is empty.
    """
    groups = samples.select(
        "sample_id", (F.col("depth_m") >= depth_threshold).alias("is_deep")
    ).dropna()
    shares = checkpoint(
        with_relative_abundance(abundance)
        .join(groups, "sample_id")
        .drop("n", "sample_total")
    )
    count_aggs = F.count_if("is_deep").alias("deep"), F.count_if(
        ~F.col("is_deep")
    ).alias("shallow")
    n_deep, n_shallow = map(
        float, shares.select("sample_id", "is_deep").distinct().agg(*count_aggs).first()
    )

    ties = (
        shares.filter(F.lit(n_deep * n_shallow > 0))
        .groupBy("asv_id", "share")
        .agg(*count_aggs)
    )
    features = (
        with_exclusive_prefix_sum(
            ties, ["share"], "shallow", "shallow_below", ["asv_id"]
        )
        .groupBy("asv_id")
        .agg(
            F.sum("deep").alias("deep_samples"),
            F.sum("shallow").alias("shallow_samples"),
            F.expr("sum(deep * (shallow_below + shallow / 2)) AS wins"),
            F.expr("sum(pow(deep + shallow, 3)) AS cubes"),
        )
    )

    n_total = n_deep + n_shallow
    n_present = F.col("deep_samples") + F.col("shallow_samples")
    u_statistic = (
        F.col("wins")
        + (n_shallow - F.col("shallow_samples")) * (n_deep + F.col("deep_samples")) / 2
    )
    # n_total^3 minus the sum of cubed tie sizes, with the tie at 0 cancelled algebraically to preserve precision.
    tie_term = n_present * (
        n_total**2 + n_total * (n_total - n_present) + F.pow(n_total - n_present, 2)
    ) - F.col("cubes")
    stddev = F.sqrt(
        F.try_divide(n_deep * n_shallow * tie_term, F.lit(12 * n_total * (n_total - 1)))
    )
    z_score = F.when(
        tie_term > 0, F.try_divide(u_statistic - n_deep * n_shallow / 2, stddev)
    ).otherwise(0.0)
    auc = F.try_divide(u_statistic, F.lit(n_deep * n_shallow))
    results = features.select(
        "asv_id",
        "deep_samples",
        "shallow_samples",
        auc.alias("auc"),
        z_score.alias("z_score"),
    )
    adjusted = with_q_values(
        results.withColumn(
            "p_value", F.arrow_udf(_two_sided_p_values, "double")("z_score")
        ),
        "asv_id",
    )
    return adjusted.withColumns(
        {
            name: F.expr(f"IF({name} < {_MIN_PROBABILITY}, 0, {name})")
            for name in ("p_value", "q_value")
        }
    )


def with_q_values(results: DataFrame, key: str) -> DataFrame:
    """Add ``q_value``, the Benjamini-Hochberg adjusted ``p_value``. ``key`` must uniquely identify each test."""
    results = checkpoint(results)
    ranked = with_row_number(results, ["p_value", key], "_rank")
    scaled = ranked.withColumn(
        "_scaled", F.col("p_value") * results.count() / F.col("_rank")
    )
    return with_running_min(scaled, [F.desc("_rank")], "_scaled", "q_value").drop(
        "_rank", "_scaled"
    )


def _two_sided_p_values(z_scores: pa.Array) -> pa.Array:
    return pa.array(
        [math.erfc(abs(z) / math.sqrt(2)) for z in z_scores.to_pylist()], pa.float64()
    )
