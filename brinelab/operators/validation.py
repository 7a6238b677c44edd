"""Validation rules and data quality metrics for cleaned samples."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brinelab.functions.text import WHITE_SPACE, base_name
from brinelab.operators.cleaning import COLLECTION_TIME_COLUMN, MEASUREMENTS
from brinelab.operators.joins import with_membership_flag
from brinelab.operators.ranking import first_per_group


@dataclass(frozen=True)
class Rule:
    """A SQL condition that rows should satisfy. Failing a severe rule quarantines the row; other rules only warn."""

    reason: str
    condition: str
    severe: bool = True


ROW_RULES = (
    Rule("missing_sample_id", f"sample_id RLIKE r'[^{WHITE_SPACE}]'"),
    Rule("invalid_latitude", "abs(latitude) <= 90"),
    Rule("invalid_longitude", "abs(longitude) <= 180"),
    Rule("invalid_collection_date", f"{COLLECTION_TIME_COLUMN} IS NOT NULL"),
    Rule("invalid_depth", "depth_m IS NULL OR depth_m >= 0"),
)
IMAGE_RULES = (
    Rule("image_missing", "image_ref IS NOT NULL", severe=False),
    Rule("image_not_found", "image_ref IS NULL OR image_available", severe=False),
)
UNIQUE_ID_RULE = Rule("duplicate_sample_id", "NOT _id_repeats", severe=False)


def is_valid(rules: Sequence[Rule] = ROW_RULES) -> Column:
    """Return a non-null predicate that is true when a row passes every severe rule."""
    conditions = " AND ".join(f"({rule.condition})" for rule in rules if rule.severe)
    return F.expr(f"coalesce({conditions or 'true'}, false)")


def filter_valid(cleaned: DataFrame) -> DataFrame:
    """Return the valid samples, keeping duplicate rows and IDs."""
    return cleaned.filter(is_valid())


def first_samples(samples: DataFrame) -> DataFrame:
    """Deduplicate by ``sample_id``, keeping the row with the lowest ``row_no``."""
    return first_per_group(samples, ["sample_id"], ["row_no"])


def validate(
    cleaned: DataFrame,
    images: DataFrame | None = None,
    flag_duplicates: bool = True,
    rules: Sequence[Rule] = ROW_RULES,
) -> DataFrame:
    """Add ``invalid_reasons``, a ``;``-separated list of the failed rules, and ``is_valid``.

    If ``images`` is given, each row's image is looked up in it and ``image_available`` is also added. Its
    ``file_name`` values must be unique. ``flag_duplicates`` flags every row with a duplicate ID, including null IDs.
    """
    df, rules = cleaned, list(rules)
    if images is not None:
        image_names = images.select("file_name")
        df = with_membership_flag(
            df,
            base_name("image_ref"),
            image_names,
            "image_available",
            ["row_no", "sample_id"],
        )
        rules += IMAGE_RULES
    if flag_duplicates:
        duplicate_ids = (
            cleaned.groupBy("sample_id").count().filter("count > 1").select("sample_id")
        )
        df = with_membership_flag(df, F.col("sample_id"), duplicate_ids, "_id_repeats")
        rules.append(UNIQUE_ID_RULE)
    reasons = [
        F.when(F.expr(f"({rule.condition}) IS NOT TRUE"), rule.reason) for rule in rules
    ]
    validation_cols = {
        "invalid_reasons": F.concat_ws(";", *reasons),
        "is_valid": is_valid(rules),
    }
    return df.withColumns(validation_cols).drop("_id_repeats")


def row_counts(validated: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Return total, valid and invalid row counts and the valid fraction, overall or per group. Supports streaming."""
    counts = validated.groupBy(*group_cols).agg(
        F.count("*").alias("total_rows"), F.count_if("is_valid").alias("valid_rows")
    )
    return counts.selectExpr(
        "*",
        "total_rows - valid_rows AS invalid_rows",
        "valid_rows / greatest(total_rows, 1) AS valid_fraction",
    )


def reason_counts(validated: DataFrame, rules: Sequence[Rule] = ROW_RULES) -> DataFrame:
    """Count the affected and quarantined rows for each failure reason that occurs."""
    is_severe = F.col("reason").isin([rule.reason for rule in rules if rule.severe])
    return (
        validated.select(
            F.explode(F.split("invalid_reasons", ";")).alias("reason"), "is_valid"
        )
        .filter("reason != ''")
        .groupBy("reason", is_severe.alias("severe"))
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(~F.col("is_valid")).alias("quarantined_rows"),
        )
    )


def find_duplicate_ids(cleaned: DataFrame) -> DataFrame:
    """Find duplicate sample IDs. ``versions`` is 1 for exact duplicates and higher if the rows conflict."""
    value_cols = [
        COLLECTION_TIME_COLUMN,
        *MEASUREMENTS,
        "species",
        "image_ref",
        "asv_table_ref",
    ]
    versions = cleaned.groupBy("sample_id", *value_cols).agg(
        F.count("*").alias("row_count"),
        F.count_if(is_valid()).alias("valid_rows"),
        F.min("row_no").alias("first_row_no"),
        F.max("row_no").alias("last_row_no"),
    )
    id_stats = versions.groupBy("sample_id").agg(
        F.sum("row_count").alias("row_count"),
        F.sum("valid_rows").alias("valid_rows"),
        F.count("*").alias("versions"),
        F.min("first_row_no").alias("first_row_no"),
        F.max("last_row_no").alias("last_row_no"),
    )
    return id_stats.filter("row_count > 1")
