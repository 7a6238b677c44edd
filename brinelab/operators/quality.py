"""Data quality gates, summary metrics and cross-source audits."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brinelab.functions.numeric import fraction_of_rows
from brinelab.functions.text import base_name
from brinelab.operators.explorer import value_bounds
from brinelab.operators.unified import prepare_for_analysis
from brinelab.scratch import checkpoint

log = logging.getLogger(__name__)

# Minimum acceptable fractions of valid rows, matched names, and rows with an image, ASV counts and coordinates.
MIN_VALID_FRACTION = 0.95
MIN_NAME_MATCH_RATE = 0.9
MIN_IMAGE_COVERAGE = 0.2
MIN_ASV_COVERAGE = 0.8
MIN_GEOGRAPHIC_COVERAGE = 0.5

EXIT_REJECTED = 2


@dataclass(frozen=True)
class Gate:
    """The minimum fraction of valid rows for a load, and whether falling below it fails the job."""

    threshold: float = MIN_VALID_FRACTION
    enforced: bool = False

    def decide(self, valid_fraction: float) -> tuple[bool, int]:
        """Return ``(passed, exit_code)``. A failure is logged even if the gate is not enforced."""
        if valid_fraction >= self.threshold:
            return True, 0
        log.warning(
            "Only %.4f of the rows are valid; the gate asks for %s",
            valid_fraction,
            self.threshold,
        )
        return False, EXIT_REJECTED if self.enforced else 0


def evaluate_gates(row_counts: DataFrame, gates: Mapping[str, Gate]) -> DataFrame:
    """Evaluate each named quality gate against a load's single-row count summary."""
    counts = checkpoint(row_counts)
    valid_fraction = counts.first().valid_fraction
    decisions = [
        (name, float(gate.threshold), *gate.decide(valid_fraction))
        for name, gate in gates.items()
    ]
    decision_rows = F.inline(
        F.array(*[F.struct(*map(F.lit, decision)) for decision in decisions])
    )
    results = counts.select(
        "*", decision_rows.alias("gate_name", "threshold", "passed", "exit_code")
    )
    return results.select(
        "gate_name", "threshold", *counts.columns, "passed", "exit_code"
    )


def run_checks(df: DataFrame, checks: Mapping[str, tuple[Column, float]]) -> DataFrame:
    """Compute the named aggregate metrics in one pass and report whether each meets its threshold."""
    check_structs = [
        F.struct(
            F.lit(name).alias("check_name"),
            metric.cast("double").alias("measured"),
            F.lit(float(threshold)).alias("threshold"),
        )
        for name, (metric, threshold) in checks.items()
    ]
    results = df.agg(F.array(*check_structs).alias("checks")).select(
        F.inline_outer("checks")
    )
    return results.withColumn("passed", F.expr("measured >= threshold"))


def build_scorecard(unified: DataFrame) -> DataFrame:
    """Check that the unified table is non-empty and meets the image, ASV and geographic coverage thresholds."""
    checks = {
        "data_ingestion": (F.count("*"), 1),
        "image_coverage": (fraction_of_rows("image_available"), MIN_IMAGE_COVERAGE),
        "asv_coverage": (fraction_of_rows("has_asv"), MIN_ASV_COVERAGE),
        "geographic_coverage": (
            fraction_of_rows("has_coordinates"),
            MIN_GEOGRAPHIC_COVERAGE,
        ),
    }
    return run_checks(prepare_for_analysis(unified), checks)


def summary(unified: DataFrame) -> DataFrame:
    """Summarise sample and species counts, coverage and value ranges in one row. Input numbers and dates may be strings."""
    flags = {
        "images": "image_available",
        "asv": "has_asv",
        "coordinates": "has_coordinates",
    }
    total, bounds = F.count("*"), value_bounds()
    return prepare_for_analysis(unified).agg(
        total.alias("total_samples"),
        *[
            F.count_if(flag).alias(f"samples_with_{label}")
            for label, flag in flags.items()
        ],
        *[
            F.bround(F.try_divide(F.count_if(flag) * 100, total), 1).alias(
                f"{label}_percent"
            )
            for label, flag in flags.items()
        ],
        F.count_distinct("species").alias("unique_species"),
        *[bounds[name] for name in ("date_min", "date_max", "depth_min", "depth_max")],
        F.avg("depth_m").alias("depth_mean"),
        *[bounds[name] for name in ("lat_min", "lat_max", "lon_min", "lon_max")],
    )


def id_overlap(samples: DataFrame, sources: Mapping[str, DataFrame]) -> DataFrame:
    """For each count source, count the distinct sample IDs shared with ``samples`` and those unique to each side."""
    tagged_dfs = [
        df.select("sample_id", F.lit(1 << bit).alias("sides"))
        for bit, df in enumerate([samples, *sources.values()])
    ]
    id_bitmasks = (
        reduce(lambda a, b: a.union(b), tagged_dfs)
        .dropna()
        .groupBy("sample_id")
        .agg(F.bit_or("sides").alias("sides"))
    )
    in_samples, *source_flags = [
        F.getbit("sides", F.lit(bit)) == 1 for bit in range(len(tagged_dfs))
    ]
    overlaps = [
        F.struct(
            F.lit(name).alias("count_source"),
            F.count_if(in_samples & in_source).alias("shared_ids"),
            F.count_if(in_samples & ~in_source).alias("samples_only"),
            F.count_if(~in_samples & in_source).alias("counts_only"),
        )
        for name, in_source in zip(sources, source_flags)
    ]
    return id_bitmasks.agg(F.array(*overlaps).alias("overlaps")).select(
        F.inline_outer("overlaps")
    )


def image_audit(samples: DataFrame, images: DataFrame) -> DataFrame:
    """Classify every referenced or stored image as ``not_found``, ``unused``, ``linked`` or ``shared``."""
    referenced_images = (
        samples.filter("image_ref IS NOT NULL")
        .groupBy(base_name("image_ref").alias("file_name"))
        .agg(
            F.count("*").alias("sample_rows"),
            F.count_distinct("sample_id").alias("sample_ids"),
        )
    )
    stored_images = images.select(
        "file_name", F.octet_length("file_bytes").cast("bigint").alias("size_bytes")
    )
    status = (
        F.when(F.isnull("size_bytes"), "not_found")
        .when(F.col("sample_ids") == 0, "unused")
        .when(F.col("sample_ids") == 1, "linked")
        .otherwise("shared")
    )
    return (
        referenced_images.join(stored_images, "file_name", "full")
        .fillna(0, ["sample_rows", "sample_ids"])
        .select(
            "file_name",
            status.alias("status"),
            "sample_rows",
            "sample_ids",
            "size_bytes",
        )
    )
