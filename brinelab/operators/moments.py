"""Covariances and correlations between the numeric columns of a wide table.

One aggregate per column pair would require thousands of expressions, far more than Spark compiles efficiently.
Instead, each task reduces its partition to a few small matrices, and Spark merges these partial aggregates.
"""

from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brinelab.functions.numeric import clamp_correlation
from brinelab.functions.text import quoted

_PARTIAL_MOMENTS_SCHEMA = (
    "col_a string, col_b string, n double, product double, "
    "mean_a double, squares_a double, low_a double, high_a double, "
    "mean_b double, squares_b double, low_b double, high_b double"
)


class _Moments(NamedTuple):
    """Square matrices whose entry (a, b) is a statistic of column a over the rows where a and b are non-null."""

    n: np.ndarray
    product: np.ndarray
    mean: np.ndarray
    squares: np.ndarray
    low: np.ndarray
    high: np.ndarray


def pairwise_moments(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute centred sums for each ordered pair of columns, over the rows where both are non-null.

    Returns ``col_a``, ``col_b``, ``pair_rows``, ``mean_a``, the sums ``product``, ``squares_a`` and
    ``squares_b``, and ``both_vary``.
    """

    def reduce_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        moments = reduce(
            _merge_moments,
            map(_compute_batch_moments, batches),
            _empty_moments(len(columns)),
        )
        names_a, names_b = zip(*product(columns, repeat=2))
        result = {
            "col_a": names_a,
            "col_b": names_b,
            "n": moments.n.ravel(),
            "product": moments.product.ravel(),
        }
        for suffix, order in (("a", "C"), ("b", "F")):
            for stat in ("mean", "squares", "low", "high"):
                result[f"{stat}_{suffix}"] = getattr(moments, stat).ravel(order)
        yield pa.record_batch(result)

    values = df.selectExpr(
        *[f"double({quoted(name)}) AS c{index}" for index, name in enumerate(columns)]
    )
    # An all-null row affects no statistics, but ensures every pair appears even if the table has no partitions.
    null_row = df.sparkSession.range(1, numPartitions=1).selectExpr(
        *["double(NULL)"] * len(columns)
    )
    partials = values.union(null_row).mapInArrow(
        reduce_partition, _PARTIAL_MOMENTS_SCHEMA
    )

    pair_window = Window.partitionBy("col_a", "col_b")
    for suffix in "ab":
        global_mean = F.try_divide(
            F.sum(F.expr(f"n * mean_{suffix}")).over(pair_window),
            F.sum("n").over(pair_window),
        )
        partials = partials.withColumn(
            f"offset_{suffix}", F.col(f"mean_{suffix}") - global_mean
        )
    return partials.groupBy("col_a", "col_b").agg(
        F.expr("bigint(sum(n)) AS pair_rows"),
        F.expr("try_divide(sum(n * mean_a), sum(n)) AS mean_a"),
        F.expr("sum(product + n * (offset_a * offset_b)) AS product"),
        F.expr("sum(squares_a + n * (offset_a * offset_a)) AS squares_a"),
        F.expr("sum(squares_b + n * (offset_b * offset_b)) AS squares_b"),
        F.expr("min(low_a) < max(high_a) AND min(low_b) < max(high_b) AS both_vary"),
    )


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute Pearson's ``r`` for each ordered column pair; null if either is constant where both are non-null."""
    r = F.expr(
        "IF(col_a = col_b, 1, try_divide(product, sqrt(squares_a) * sqrt(squares_b)))"
    )
    return pairwise_moments(df, columns).select(
        "col_a",
        "col_b",
        "pair_rows",
        F.when(F.col("both_vary"), clamp_correlation(r)).alias("r"),
    )


def mean_and_scatter(
    df: DataFrame, columns: Sequence[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the mean vector and scatter matrix of the given non-null columns, for fitting small models."""
    column_index = {name: position for position, name in enumerate(columns)}
    mean = np.zeros(len(columns))
    scatter = np.zeros((len(columns), len(columns)))
    for pair in pairwise_moments(df, columns).filter("pair_rows > 0").collect():
        mean[column_index[pair.col_a]] = pair.mean_a
        scatter[column_index[pair.col_a], column_index[pair.col_b]] = (
            pair.product if pair.both_vary else 0
        )
    return mean, scatter


def _empty_moments(num_columns: int) -> _Moments:
    return _Moments(
        *[
            np.full((num_columns, num_columns), initial)
            for initial in (0.0, 0.0, 0.0, 0.0, np.inf, -np.inf)
        ]
    )


def _compute_batch_moments(batch: pa.RecordBatch) -> _Moments:
    """Compute the moments of one batch. Columns with the same null mask share one matrix multiplication."""
    values = np.stack(
        [column.to_numpy(zero_copy_only=False) for column in batch.columns]
    )
    is_valid = np.isfinite(values)
    columns_by_mask = {}
    for index, mask in enumerate(is_valid):
        columns_by_mask.setdefault(mask.tobytes(), []).append(index)

    moments = _empty_moments(len(values))
    for cols_a, cols_b in product(columns_by_mask.values(), repeat=2):
        both_valid = is_valid[cols_a[0]] & is_valid[cols_b[0]]
        if both_valid.any():
            block = np.ix_(cols_a, cols_b)
            a = values[cols_a][:, both_valid]
            b = values[cols_b][:, both_valid]
            mean = a.mean(axis=1, keepdims=True)
            moments.n[block] = both_valid.sum()
            moments.product[block] = np.einsum(
                "ik,jk->ij", a - mean, b - b.mean(axis=1, keepdims=True)
            )
            moments.mean[block] = mean
            moments.squares[block] = np.square(a - mean).sum(axis=1, keepdims=True)
            moments.low[block] = a.min(axis=1, keepdims=True)
            moments.high[block] = a.max(axis=1, keepdims=True)
    return moments


def _merge_moments(first: _Moments, second: _Moments) -> _Moments:
    """Merge two sets of centred sums with a numerically stable update (Chan, Golub and LeVeque, 1979)."""
    n = first.n + second.n
    second_fraction = second.n / np.maximum(n, 1)
    delta = second.mean - first.mean
    weight = first.n * second_fraction
    return _Moments(
        n=n,
        product=first.product + second.product + weight * (delta * delta.T),
        mean=first.mean + delta * second_fraction,
        squares=first.squares + second.squares + weight * (delta * delta),
        low=np.minimum(first.low, second.low),
        high=np.maximum(first.high, second.high),
    )
