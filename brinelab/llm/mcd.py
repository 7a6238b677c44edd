"""Minimum covariance determinant estimates for many groups at once, with built-in functions only.

The estimate is the mean and covariance of the tightest part of a group. It is found by concentration steps
(Rousseeuw and Van Driessen, 1999) from two deterministic starts: keep the rows nearest to the current estimate,
estimate again, and repeat while the determinant falls. A step sums moments per thin shell of distance where the
rows lie, so no group is ever sorted or gathered, however large it is.

The identity matrix is added to every covariance (Boudt et al., 2020). A statistic that is constant in most rows
then has a spread of one unit instead of none, so callers choose units below which differences do not matter.
"""

import math
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brinelab.operators.joins import broadcast_if_small, lookup_join

_MAX_BROADCAST_ESTIMATES = 100_000
_BINS_PER_LOG_UNIT = 64
_REWEIGHTING_LEVEL = 0.975


def fit_robust_covariance(
    vectors: DataFrame,
    size: int,
    support: float = 0.75,
    tolerance: float = 0.01,
    max_steps: int = 30,
) -> DataFrame:
    """For each ``group`` of the arrays ``x`` of ``size`` numbers, its ``center`` and flattened ``precision`` matrix.

    ``support`` is the share of a group that is taken to be sound. Rows that tie for the last places in it count in
    part. The steps end once no log determinant changes by ``tolerance``. A last step takes back all rows that the
    raw estimate finds plausible.
    """
    estimates = broadcast_if_small(
        _compute_initial_estimates(vectors, size), _MAX_BROADCAST_ESTIMATES
    )
    for _ in range(max_steps):
        estimates = broadcast_if_small(
            _run_concentration_step(vectors, estimates, size, support),
            _MAX_BROADCAST_ESTIMATES,
        )
        if estimates.filter(
            F.abs(F.col("previous") - F.col("log_det")) > tolerance
        ).isEmpty():
            break

    best = estimates.groupBy("group").agg(
        F.min(F.struct("log_det", "start", "center", "precision")).alias("best")
    )
    best = broadcast_if_small(
        best.select("group", "best.center", "best.precision"), _MAX_BROADCAST_ESTIMATES
    )
    plausible = squared_distance(size) <= chi_square_quantile(_REWEIGHTING_LEVEL, size)
    sums = (
        lookup_join(vectors, best, "group")
        .filter(plausible)
        .groupBy("group")
        .agg(*_moment_aggregates(size))
    )
    final = _estimate_from_moments(
        sums, size, _consistency_factor(_REWEIGHTING_LEVEL, size)
    )
    return broadcast_if_small(
        final.select("group", "center", "precision"), _MAX_BROADCAST_ESTIMATES
    )


def squared_distance(size: int) -> Column:
    """The squared Mahalanobis distance of ``x`` from ``center`` under ``precision``."""
    terms = [
        f"{1 if i == j else 2} * precision[{i * size + j}] * (x[{i}] - center[{i}]) * (x[{j}] - center[{j}])"
        for i, j in _upper_triangle_indices(size)
    ]
    return F.abs(F.expr(" + ".join(terms)))


def chi_square_quantile(level: float, degrees: int) -> float:
    """The value that a chi-square variable stays below with probability ``level``, by bisection."""
    low, high = 0.0, 100.0 + 10 * degrees
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if _chi_square_cdf(middle, degrees) < level
            else (low, middle)
        )
    return high


def _chi_square_cdf(value: float, degrees: int) -> float:
    powers = (degrees / 2 + term for term in range(100 + int(value)))
    return sum(
        math.exp(power * math.log(value / 2) - value / 2 - math.lgamma(power + 1))
        for power in powers
    )


def _consistency_factor(share: float, size: int) -> float:
    """By how much the covariance of the central ``share`` of a normal distribution is too small."""
    return share / _chi_square_cdf(chi_square_quantile(share, size), size + 2)


def _compute_initial_estimates(vectors: DataFrame, size: int) -> DataFrame:
    """The classical estimate, and a ball around the medians. Those are of rounded values, of which there are few."""
    medians = F.array(
        *[F.expr(f"median(rint(4 * x[{i}])) / 4") for i in range(size)]
    ).alias("medians")
    classical = _estimate_from_moments(
        vectors.groupBy("group").agg(medians, *_moment_aggregates(size)), size, 1.0
    )
    identity = F.lit([float(i == j) for i in range(size) for j in range(size)])
    ball = F.struct(F.col("medians").alias("center"), identity.alias("precision"))
    starts = classical.select(
        "group", F.posexplode(F.array(F.struct("center", "precision"), ball))
    )
    return starts.select(
        "group", F.col("pos").alias("start"), "col.*", F.lit(math.inf).alias("log_det")
    )


def _run_concentration_step(
    vectors: DataFrame, estimates: DataFrame, size: int, support: float
) -> DataFrame:
    run = ["group", "start", "previous"]
    shells = (
        lookup_join(
            vectors,
            estimates.select("group", "start", "center", "precision", "log_det"),
            "group",
        )
        .withColumnRenamed("log_det", "previous")
        .groupBy(
            *run,
            F.floor(F.log1p(squared_distance(size)) * _BINS_PER_LOG_UNIT).alias(
                "shell"
            ),
        )
        .agg(*_moment_aggregates(size))
    )
    whole = Window.partitionBy(run)
    room = (
        F.ceil(support * F.sum("n").over(whole))
        - F.sum("n").over(whole.orderBy("shell"))
        + F.col("n")
    )
    inner = shells.withColumn("share", F.least(room / F.col("n"), F.lit(1.0))).filter(
        "share > 0"
    )
    sums = inner.groupBy(run).agg(
        *[F.expr(f"sum(share * {name}) AS {name}") for name in _moment_terms(size)]
    )
    return _estimate_from_moments(
        sums, size, _consistency_factor(support, size)
    ).select(*run, "center", "precision", "log_det")


def _estimate_from_moments(sums: DataFrame, size: int, inflation: float) -> DataFrame:
    """Add ``center``, ``precision`` and ``log_det``, inverting the covariance by Gauss-Jordan elimination."""
    covariance = ", ".join(
        f"{inflation}D * (s{min(i, j)}_{max(i, j)} - s{i} * s{j} / n) / n + {int(i == j)}"
        for i in range(size)
        for j in range(size)
    )
    pivot = f"state.m[k * {size + 1}]"
    row = f"CAST(cell DIV {size} AS int)"
    column = f"cell % {size}"
    inverse = f"""
        aggregate(
            sequence(0, {size - 1}),
            named_struct('m', array({covariance}), 'log_det', 0D),
            (state, k) -> named_struct(
                'm', transform(state.m, (value, cell) -> CASE
                    WHEN {row} = k AND {column} = k THEN 1 / {pivot}
                    WHEN {row} = k THEN value / {pivot}
                    WHEN {column} = k THEN -value / {pivot}
                    ELSE value - state.m[{row} * {size} + k] * state.m[k * {size} + {column}] / {pivot} END),
                'log_det', state.log_det + ln({pivot})))
    """
    center = F.array(*[F.expr(f"s{i} / n") for i in range(size)])
    results = {
        "center": center,
        "precision": F.col("inverse.m"),
        "log_det": F.col("inverse.log_det"),
    }
    return sums.withColumn("inverse", F.expr(inverse)).withColumns(results)


def _moment_aggregates(size: int) -> list[Column]:
    return [
        F.expr(f"sum({term}) AS {name}") for name, term in _moment_terms(size).items()
    ]


def _moment_terms(size: int) -> dict[str, str]:
    """What is summed per row: 1, each coordinate, and each product of two."""
    products = {
        f"s{i}_{j}": f"x[{i}] * x[{j}]" for i, j in _upper_triangle_indices(size)
    }
    return {"n": "1D"} | {f"s{i}": f"x[{i}]" for i in range(size)} | products


def _upper_triangle_indices(size: int) -> list[tuple[int, int]]:
    return list(combinations_with_replacement(range(size), 2))
