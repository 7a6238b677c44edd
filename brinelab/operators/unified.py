"""The unified table: valid samples joined with their matrix counts and thumbnails."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brinelab.functions.cells import as_count
from brinelab.functions.text import base_name, quoted
from brinelab.operators.cleaning import restore_types
from brinelab.operators.joins import with_membership_flag, salted_left_join
from brinelab.operators.matrix import feature_columns

THUMBNAIL_FOLDER = "thumbnails"

# Partition column of the stored table, holding the collection month.
STORED_MONTH = "stored_month"

# Metadata that marks a feature column. It is preserved when the table is written to Parquet.
_FEATURE_METADATA = {"feature": True}


def panel_columns(unified: DataFrame) -> list[str]:
    """Return a unified table's feature columns, falling back to the ASV prefix for tables written by other tools."""
    marked = [
        field.name
        for field in unified.schema
        if _FEATURE_METADATA.items() <= field.metadata.items()
    ]
    return marked or [
        name
        for name in unified.columns
        if name.lower().startswith("asv") and name != "asv_table_ref"
    ]


def mark_feature_columns(df: DataFrame, feature_cols: Collection[str]) -> DataFrame:
    """Attach feature metadata to the given columns."""
    columns = {name: F.col(quoted(name)) for name in df.columns}
    columns |= {
        name: columns[name].alias(name, metadata=_FEATURE_METADATA)
        for name in feature_cols
    }
    return df.select(*columns.values())


def has_coordinates() -> Column:
    """Return a predicate that is true when both latitude and longitude are non-null."""
    return F.expr("latitude IS NOT NULL AND longitude IS NOT NULL")


def with_counts(samples: DataFrame, counts: DataFrame) -> DataFrame:
    """Left join samples to all wide count rows with the same ``sample_id``, flagging matches in ``has_asv``."""
    counts = mark_feature_columns(counts, feature_columns(counts)).withColumnRenamed(
        "row_no", "matrix_row_no"
    )
    sample_cols, count_cols = [
        {name.lower() for name in df.columns} for df in (samples, counts)
    ]
    if conflicting_cols := sorted(sample_cols & count_cols - {"sample_id"}):
        raise ValueError(
            f"The samples and the count matrix both have the columns {conflicting_cols}"
        )
    keys = ["row_no", "matrix_row_no"] if "row_no" in sample_cols else ["matrix_row_no"]
    joined = salted_left_join(samples, counts, "sample_id", "matrix_row_no")
    return joined.selectExpr(
        *keys, f"* EXCEPT ({', '.join(keys)})", "matrix_row_no IS NOT NULL AS has_asv"
    )


def with_thumbnails(samples: DataFrame, thumbnails: DataFrame) -> DataFrame:
    """Add ``thumbnail_path``, and set ``image_available`` to whether ``thumbnails`` contains its ``file_name``."""
    file_name = base_name("image_ref")
    path = F.concat(F.lit(f"{THUMBNAIL_FOLDER}/"), file_name)
    df = samples.drop("image_available").withColumn("thumbnail_path", path)
    return with_membership_flag(
        df,
        file_name,
        thumbnails.select("file_name"),
        "image_available",
        ["row_no", "sample_id"],
    )


def prepare_for_analysis(unified: DataFrame) -> DataFrame:
    """Prepare any stored unified table for analysis by casting its string columns and adding missing flags."""
    feature_cols = panel_columns(unified)
    dtypes = dict(unified.dtypes)
    string_cols = [name for name in feature_cols if dtypes[name] == "string"]
    count_exprs = {
        name: F.when(F.isnotnull(quoted(name)), as_count(name)) for name in string_cols
    }
    flags = {"has_coordinates": has_coordinates()}
    if "image_available" not in dtypes:
        flags["image_available"] = F.lit(False)
    if "has_asv" not in dtypes:
        flags["has_asv"] = F.coalesce(
            F.lit(None), *map(quoted, feature_cols)
        ).isNotNull()
    return mark_feature_columns(
        restore_types(unified).withColumns(count_exprs), feature_cols
    ).withColumns(flags)
