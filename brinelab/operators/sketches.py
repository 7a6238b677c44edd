"""Approximate distinct feature and sample counts over time, using mergeable monthly HyperLogLog sketches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brinelab.functions.times import month_label, period_start
from brinelab.operators.abundance import filter_detections

# 2^14 registers per sketch: at most 16 kB, for a standard error of 0.8%.
_SKETCH_BITS = 14


def monthly_summaries(counts: DataFrame) -> DataFrame:
    """Compute total reads and HyperLogLog sketches of the features and samples for each load month."""
    summaries = (
        filter_detections(counts)
        .groupBy(period_start("loaded_at", "month").alias("load_month"))
        .agg(
            F.sum("n").alias("total_count"),
            F.hll_sketch_agg(F.xxhash64("asv_id"), _SKETCH_BITS).alias("features"),
            F.hll_sketch_agg(F.xxhash64("sample_id"), _SKETCH_BITS).alias("samples"),
        )
    )
    return summaries.withColumn("load_month", month_label("load_month"))


def estimate_by_period(summaries: DataFrame) -> DataFrame:
    """Roll up reads and approximate distinct counts by month, year and ``all``. A month may have multiple summaries."""
    periods = F.explode(
        F.array("load_month", F.substring("load_month", 1, 4), F.lit("all"))
    )
    return (
        summaries.withColumn("load_period", periods)
        .groupBy("load_period")
        .agg(
            F.sum("total_count").alias("total_count"),
            F.hll_sketch_estimate(F.hll_union_agg("features")).alias("approx_features"),
            F.hll_sketch_estimate(F.hll_union_agg("samples")).alias("approx_samples"),
        )
    )
