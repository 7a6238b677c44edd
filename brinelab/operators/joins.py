"""Skew-resistant joins that keep partitions balanced when one key accounts for a large share of the rows."""

import math
from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brinelab.operators.projection import with_columns_evaluated_once
from brinelab.scratch import checkpoint

# Maximum row count for broadcasting a narrow table.
BROADCAST_ROWS = 1_000_000

# Target number of right-side rows per key and salt bucket in a salted join.
FAN_OUT = 16

# Number of salt buckets for rows with a null key.
_NULL_SALTS = 4096


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    keys: str | Sequence[str],
    how: str = "left",
    where: Column | None = None,
) -> DataFrame:
    """Join ``rows`` to a lookup table in a way that lets Spark split a hot key.

    Adaptive query execution splits a skewed join only if both sides come directly from a shuffle, and a table
    that was just aggregated by the join key does not. Null-safe equality forces a separate shuffle for it.
    It also means that a null key in ``table`` matches the null keys in ``rows``.
    """
    keys = [keys] if isinstance(keys, str) else keys
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    conditions = [F.expr(f"{key} <=> {alias}") for key, alias in key_aliases.items()]
    if where is not None:
        conditions.append(where)
    table = table.withColumnsRenamed(key_aliases)
    if how != "inner":
        return rows.join(table, conditions, how).drop(*key_aliases.values())
    # Use a left join and filter: an inner join might broadcast the left side based on its compressed size on disk.
    joined = rows.join(table.withColumn("_found", F.lit(True)), conditions, "left")
    return (
        with_columns_evaluated_once(joined, {"_found": F.isnotnull("_found")})
        .filter("_found")
        .drop("_found", *key_aliases.values())
    )


def with_membership_flag(
    rows: DataFrame,
    key: Column,
    lookup_keys: DataFrame,
    flag_col: str,
    salt_cols: Sequence[str] = (),
) -> DataFrame:
    """Add a boolean ``flag_col`` indicating whether ``key`` is in ``lookup_keys``, one column of distinct values.

    To avoid sending all null keys to one task, they are salted by whichever ``salt_cols`` exist in ``rows``.
    """
    salt = F.pmod(
        F.hash(F.lit(0), *[name for name in salt_cols if name in rows.columns]),
        F.lit(_NULL_SALTS),
    )
    salted_rows = rows.withColumn("_key", key).withColumn(
        "_salt", F.when(F.isnull("_key"), salt).otherwise(0)
    )
    salts = F.expr(f"explode(sequence(0, IF(_key IS NULL, {_NULL_SALTS - 1}, 0)))")
    salted_lookup = (
        lookup_keys.toDF("_key")
        .withColumn("_listed", F.lit(True))
        .withColumn("_salt", salts)
    )
    joined = lookup_join(salted_rows, salted_lookup, ["_key", "_salt"])
    return joined.withColumn(flag_col, F.isnotnull("_listed")).drop(
        "_key", "_salt", "_listed"
    )


def salted_left_join(
    rows: DataFrame,
    right: DataFrame,
    key: str,
    right_id_col: str,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Left join with salting for hot keys on either or both sides. ``right_id_col`` must identify each right row.

    Spark splits only the left side of a skewed outer join, and by input bytes rather than output rows. Each key's
    right rows are therefore salted into buckets of about ``fan_out``, and its left rows are replicated to every
    bucket. A task's input is then proportional to its output: left rows times right rows.
    """
    bucket_counts = right.groupBy(key).agg(
        F.ceil(F.count("*") / fan_out).alias("_parts")
    )
    hot_keys = broadcast_if_small(bucket_counts.filter("_parts > 1").dropna())
    num_buckets = F.coalesce("_parts", F.lit(1))
    salted_left = lookup_join(rows, hot_keys, key).withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_buckets - 1))
    )
    salted_right = (
        lookup_join(right, hot_keys, key)
        .withColumn("_salt", F.pmod(F.xxhash64(right_id_col), num_buckets))
        .drop("_parts")
    )
    joined = salted_left.join(salted_right, [key, "_salt"], "left")
    return joined.filter(F.isnull("_parts") | F.isnotnull(right_id_col)).drop(
        "_parts", "_salt"
    )


def broadcast_if_small(table: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Checkpoint a table and add a broadcast hint if it has at most ``max_rows`` rows. Otherwise joins shuffle it.

    Without this, Spark learns a derived table's size only after it has also shuffled the large side.
    """
    table = checkpoint(table)
    return F.broadcast(table) if table.count() <= max_rows else table


def filter_files_by_name(files: DataFrame, names: DataFrame) -> Iterator[DataFrame]:
    """Yield one or more batches of files whose ``file_name`` is in ``names``, without shuffling file content."""
    return _filter_files_in_batches(files, names, keep_listed=True)


def filter_unseen_files(files: DataFrame, seen: DataFrame) -> Iterator[DataFrame]:
    """Yield one or more batches of files whose ``file_name`` is not in ``seen``, without shuffling file content."""
    return _filter_files_in_batches(files, seen, keep_listed=False)


def _filter_files_in_batches(
    files: DataFrame, listed_names: DataFrame, keep_listed: bool
) -> Iterator[DataFrame]:
    """Join on file names only, then broadcast the included or excluded names, whichever set is smaller.

    If both exceed the broadcast limit, yield one batch per hash bucket of names. Consume each batch before the next.
    """
    names = with_membership_flag(
        files.select("file_name"),
        F.col("file_name"),
        listed_names.select("file_name").distinct(),
        "listed",
    )
    names = checkpoint(names)
    is_included = F.col("listed") == keep_listed
    num_included, num_excluded = names.agg(
        F.count_if(is_included), F.count_if(~is_included)
    ).first()
    in_smaller_set, join_type = (
        (is_included, "left_semi")
        if num_included <= num_excluded
        else (~is_included, "left_anti")
    )
    num_buckets = max(1, math.ceil(min(num_included, num_excluded) / BROADCAST_ROWS))
    for bucket in range(num_buckets):
        in_bucket = F.pmod(F.xxhash64("file_name"), num_buckets) == bucket
        broadcast_names = F.broadcast(
            names.filter(in_smaller_set & in_bucket).select("file_name")
        )
        yield files.filter(in_bucket).join(broadcast_names, "file_name", join_type)
