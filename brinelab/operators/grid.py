"""Environmental fields in long format (``var_name``, ``step_time``, ``lat``, ``lon``, ``cell_value``).

Null, NaN and infinite values are treated as missing. Variables without a time dimension have null ``step_time``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brinelab.functions.numeric import grid_cell_index, finite_or_null
from brinelab.functions.times import timestamp_ntz_literal, period_start
from brinelab.operators.joins import broadcast_if_small, lookup_join

CELLS_PER_DEGREE = 8

CELL_KEYS = ["cell_y", "cell_x"]
FIELD_KEYS = ["var_name", "step_time"]

# Anomalies smaller than this are treated as floating-point error.
_ANOMALY_TOLERANCE = 1e-9


def mask_missing_values(grid: DataFrame) -> DataFrame:
    """Replace NaN and infinite cell values with null."""
    return grid.withColumn("cell_value", finite_or_null("cell_value"))


def known(grid: DataFrame) -> DataFrame:
    """Keep rows with a finite, non-null cell value."""
    return grid.filter("abs(cell_value) < double('Infinity')")


def filter_with_time_step(grid: DataFrame) -> DataFrame:
    """Keep rows with a non-null ``step_time``."""
    return grid.filter("step_time IS NOT NULL")


def grid_cell_columns(lat_col: str, lon_col: str) -> dict[str, Column]:
    """Return grid cell index expressions for the given coordinate columns, keyed by output column name."""
    return {
        name: grid_cell_index(degrees, CELLS_PER_DEGREE)
        for name, degrees in zip(CELL_KEYS, (lat_col, lon_col))
    }


def catalog(grid: DataFrame) -> DataFrame:
    """Summarise each variable's dimensions, shape and time range."""
    step_count = F.count_distinct("step_time")
    return grid.groupBy("var_name").agg(
        F.when(step_count > 0, "time,lat,lon").otherwise("lat,lon").alias("dims"),
        step_count.alias("time_steps"),
        F.count_distinct("lat").alias("lat_points"),
        F.count_distinct("lon").alias("lon_points"),
        F.count("*").alias("cells"),
        F.min("step_time").alias("first_time"),
        F.max("step_time").alias("last_time"),
    )


def stats(grid: DataFrame) -> DataFrame:
    """Compute each variable's cell counts, min, max, mean and population standard deviation."""
    return (
        mask_missing_values(grid)
        .groupBy("var_name")
        .agg(
            *_cell_count_aggs(),
            *_min_max_aggs(),
            F.avg("cell_value").alias("mean_value"),
            F.stddev_pop("cell_value").alias("std_value"),
        )
    )


def level_stats(grid: DataFrame, axis: str) -> DataFrame:
    """Compute statistics for variables with an additional ``axis``, such as depth, in their ``coordinates``.

    Returns one row per variable, time step and ``level``, plus a rollup row per variable with the other two null.
    """
    with_level = (
        mask_missing_values(grid)
        .withColumn("level", F.try_element_at("coordinates", F.lit(axis)))
        .dropna(subset="level")
    )
    grouped = with_level.groupingSets(
        [[*FIELD_KEYS, "level"], ["var_name"]], *FIELD_KEYS, "level"
    )
    return grouped.agg(
        F.count("cell_value").alias("value_cells"),
        *_min_max_aggs(),
        F.avg("cell_value").alias("mean_value"),
        F.stddev_pop("cell_value").alias("std_value"),
    )


def approximate_quantiles(
    grid: DataFrame,
    percentiles: Sequence[int] = (1, 25, 50, 75, 99),
    accuracy: int = 10_000,
) -> DataFrame:
    """Estimate each variable's percentiles using mergeable sketches, with relative rank error ``1 / accuracy``."""
    fractions = [percentile / 100 for percentile in percentiles]
    quantiles = (
        known(grid)
        .groupBy("var_name")
        .agg(
            F.count("*").alias("value_cells"),
            F.percentile_approx("cell_value", fractions, accuracy).alias("values"),
        )
    )
    by_percentile = F.explode(F.map_from_arrays(F.lit(list(percentiles)), "values"))
    return quantiles.select(
        "*", by_percentile.alias("percentile_no", "quantile_value")
    ).select("var_name", "percentile_no", "value_cells", "quantile_value")


def spatial_mean(grid: DataFrame) -> DataFrame:
    """Compute each variable's unweighted mean per time step, keeping steps where all values are missing."""
    return (
        mask_missing_values(filter_with_time_step(grid))
        .groupBy(*FIELD_KEYS)
        .agg(
            F.count("cell_value").alias("value_cells"),
            F.avg("cell_value").alias("mean_value"),
        )
    )


def rolling_stats(grid: DataFrame, months: int = 3) -> DataFrame:
    """Compute each variable's mean, min and max over windows of ``months`` calendar months, sliding monthly."""
    month = period_start("step_time", "month")
    starts = F.explode(
        F.array(*[F.add_months(month, -offset) for offset in range(months)])
    )
    windows = (
        known(filter_with_time_step(grid))
        .withColumn("window_start", starts)
        .groupBy("var_name", "window_start")
    )
    return windows.agg(
        F.count("*").alias("value_cells"),
        F.avg("cell_value").alias("mean_value"),
        *_min_max_aggs(),
    )


def first_slice(grid: DataFrame) -> DataFrame:
    """Return each variable's earliest time slice, or all of its rows if it has no time dimension."""
    earliest_steps = broadcast_if_small(
        grid.groupBy("var_name").agg(F.min("step_time").alias("step_time"))
    )
    # A literal time bound is pushed down to the scan, which can then skip the files for later steps.
    if upper_bound := earliest_steps.agg(F.max("step_time")).toArrow()[0][0].as_py():
        grid = grid.filter(
            F.isnull("step_time")
            | (F.col("step_time") <= timestamp_ntz_literal(upper_bound))
        )
    slice_df = lookup_join(grid, earliest_steps, FIELD_KEYS, "left_semi")
    return mask_missing_values(slice_df).select(
        "var_name", "lat", "lon", "step_time", "cell_value"
    )


def anomalies(grid: DataFrame) -> DataFrame:
    """Compute each value's deviation from the mean for its grid point and calendar month across all years."""
    month_window = Window.partitionBy("var_name", "lat", "lon", F.month("step_time"))
    anomaly = F.col("cell_value") - F.col("usual_value")
    return (
        known(filter_with_time_step(grid))
        .select(
            *FIELD_KEYS,
            "lat",
            "lon",
            "cell_value",
            F.avg("cell_value").over(month_window).alias("usual_value"),
        )
        .withColumn(
            "anomaly",
            F.when(F.abs(anomaly) < _ANOMALY_TOLERANCE, 0.0).otherwise(anomaly),
        )
    )


def coarsen(grid: DataFrame) -> DataFrame:
    """Downsample fields to quarterly, one-degree resolution using area-weighted means."""
    area_weight = F.when(F.isnotnull("cell_value"), F.cos(F.radians("lat")))
    weighted_mean = F.try_divide(
        F.sum(area_weight * F.col("cell_value")), F.sum(area_weight)
    )
    grouped = mask_missing_values(filter_with_time_step(grid)).groupBy(
        "var_name",
        period_start("step_time", "quarter").alias("quarter_start"),
        F.floor("lat").cast("int").alias("lat_degree"),
        F.floor("lon").cast("int").alias("lon_degree"),
    )
    return grouped.agg(
        *_cell_count_aggs(), weighted_mean.alias("mean_value"), *_min_max_aggs()
    )


def _cell_count_aggs() -> tuple[Column, Column]:
    return F.count("cell_value").alias("value_cells"), F.count_if(
        F.isnull("cell_value")
    ).alias("missing_cells")


def _min_max_aggs() -> tuple[Column, Column]:
    return F.min("cell_value").alias("min_value"), F.max("cell_value").alias(
        "max_value"
    )
