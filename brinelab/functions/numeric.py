"""Numeric expressions and aggregates."""

import math
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from brinelab.functions.text import quoted

# Relative tolerance: smaller differences between computed values are treated as floating-point error.
_NOISE = 1e-13

# Below this value the series for the Stirling error is too inaccurate, so a lookup table is used instead.
_STIRLING_SERIES_THRESHOLD = 16


def finite_or_null(name: str) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(name) < math.inf, F.col(name))


def grid_cell_index(coordinate_col: str, cells_per_degree: float) -> Column:
    """Return the index of the grid row or column containing a coordinate given in degrees."""
    return F.floor(F.col(coordinate_col) * cells_per_degree)


def weighted_sum(
    columns: Sequence[str], weights: Iterable[float], offset: float = 0.0
) -> Column:
    """Return the weighted sum of the columns plus ``offset``."""
    terms = [
        f"{float(weight)!r}D * {quoted(name)}"
        for name, weight in zip(columns, weights, strict=True)
    ]
    return F.expr(" + ".join([f"{float(offset)!r}D", *terms]))


def fraction_of_rows(condition: Column | str) -> Column:
    """Aggregate: the fraction of rows that meet the condition, or 0 for empty input."""
    return F.count_if(condition) / F.greatest(F.count("*"), F.lit(1))


def has_multiple_values(name: str) -> Column:
    """Aggregate: whether the column's values differ by more than the floating-point tolerance."""
    return F.max(name) - F.min(name) > F.abs(F.max(name)) * _NOISE


def clamp_correlation(value: Column) -> Column:
    """Clamp a correlation to [-1, 1] to correct for rounding error, preserving nulls."""
    return F.when(F.abs(value) > 1, F.signum(value)).otherwise(value)


def pearson(x: str, y: str) -> Column:
    """Aggregate: the Pearson correlation of two non-null columns; null instead of an error if either is constant."""
    correlation = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    return F.when(
        has_multiple_values(x) & has_multiple_values(y), clamp_correlation(correlation)
    )


def shannon(abundance: str) -> Column:
    """Aggregate: the Shannon index ``-sum(p ln p)`` of positive abundances, rearranged to run in a single pass."""
    total = F.sum(abundance)
    entropy = F.log(total) - F.sum(F.log(abundance) * F.col(abundance)) / total
    return F.least(F.greatest(entropy, F.lit(0.0)), F.log(F.count("*")))


def simpson(abundance: str) -> Column:
    """Aggregate: the Simpson diversity index ``1 - sum(p^2)`` of positive abundances."""
    reads = F.col(abundance).cast("double")
    total = F.sum(abundance).cast("double")
    return 1 - F.sum(reads * reads) / (total * total)


def detection_probability(abundance: Column, total: Column, draws: int) -> Column:
    """Return the probability that ``draws`` of ``total`` reads, sampled without replacement, include a feature.

    This is ``1 - C(total - abundance, draws) / C(total, draws)``. The four factorials are expanded with
    Stirling's formula and their large terms cancelled analytically, so the cost is constant and the result
    stays accurate for billions of reads.
    """
    reads = abundance.cast("double")
    total_plus_one = (total + 1).cast("double")
    remaining_plus_one = (total - abundance - draws + 1).cast("double")
    log_miss_probability = (
        (remaining_plus_one - 0.5)
        * F.log1p(reads * draws / (total_plus_one * remaining_plus_one))
        + draws * F.log1p(-reads / total_plus_one)
        + reads * F.log1p(-draws / total_plus_one)
        + _stirling_error(remaining_plus_one + draws)
        + _stirling_error(remaining_plus_one + reads)
        - _stirling_error(total_plus_one)
        - _stirling_error(remaining_plus_one)
    )
    return F.when(remaining_plus_one >= 1, -F.expm1(log_miss_probability)).otherwise(
        1.0
    )


def _stirling_error(z: Column) -> Column:
    """Return ``ln Gamma(z)`` minus its Stirling approximation, for integer ``z >= 1``."""
    exact_errors = [
        math.lgamma(k) - (k - 0.5) * math.log(k) + k - math.log(math.tau) / 2
        for k in range(1, _STIRLING_SERIES_THRESHOLD)
    ]
    z_squared = z * z
    series = (1 / 12 - (1 / 360 - 1 / (1260 * z_squared)) / z_squared) / z
    return F.when(
        z < _STIRLING_SERIES_THRESHOLD, F.element_at(F.lit(exact_errors), z.cast("int"))
    ).otherwise(series)
