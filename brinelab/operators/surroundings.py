"""Joins between samples and the environmental grid, keyed on the grid cell that contains each sample."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brinelab.functions.numeric import pearson
from brinelab.functions.text import quoted
from brinelab.functions.times import month_number
from brinelab.operators.cleaning import COLLECTION_TIME_COLUMN
from brinelab.operators.grid import (
    CELL_KEYS,
    grid_cell_columns,
    known,
    mask_missing_values,
)
from brinelab.operators.joins import lookup_join


def with_environment(samples: DataFrame, grid: DataFrame) -> DataFrame:
    """Add the temperature as of collection time and the bottom depth from each sample's grid cell.

    A reading is valid until the next one in its cell, and is exploded to one row per month of that interval.
    The as-of join then compares each sample with only one month's readings, and a heavily sampled station needs
    no sorting or regrouping.
    """
    is_temperature = "var_name = 'temperature' AND step_time IS NOT NULL"
    is_bottom = "var_name = 'bottom_depth' AND step_time IS NULL"
    values = (
        known(grid)
        .filter(f"({is_temperature}) OR ({is_bottom})")
        .withColumns(grid_cell_columns("lat", "lon"))
    )
    cells = values.groupBy(*CELL_KEYS).agg(
        F.expr(f"avg(cell_value) FILTER (WHERE {is_bottom}) AS bottom_depth"),
        F.max("step_time").alias("_latest"),
    )
    readings = (
        values.filter(is_temperature)
        .groupBy(*CELL_KEYS, F.col("step_time").alias("env_time"))
        .agg(F.avg("cell_value").alias("env_temperature"))
        .withColumn(
            "_until",
            F.lead("env_time").over(Window.partitionBy(*CELL_KEYS).orderBy("env_time")),
        )
        .withColumn(
            "_until", F.expr("coalesce(_until - INTERVAL 1 MICROSECOND, env_time)")
        )
        .withColumn(
            "_month",
            F.explode(F.sequence(month_number("env_time"), month_number("_until"))),
        )
    )
    # Cap the lookup time at the cell's latest reading so that later samples still match that reading.
    joined = lookup_join(
        samples.withColumns(grid_cell_columns("latitude", "longitude")),
        cells,
        CELL_KEYS,
    )
    joined = joined.withColumn(
        "_at", F.least(COLLECTION_TIME_COLUMN, "_latest")
    ).withColumn("_month", month_number("_at"))
    enriched = lookup_join(
        joined,
        readings,
        [*CELL_KEYS, "_month"],
        where=F.expr("_at >= env_time AND _at <= _until"),
    )
    return enriched.select(
        *map(quoted, samples.columns), "env_time", "env_temperature", "bottom_depth"
    )


def check_positions(
    samples: DataFrame, grid: DataFrame, depth_tolerance: float = 0.1
) -> DataFrame:
    """Validate each sample's position against its grid cell, adding ``deepest_bottom`` and ``position_status``.

    This catches data entry errors that pass range checks. The status is ``outside_grid``, ``on_land`` (all of the
    cell's values are missing), ``unknown_bottom`` (at sea with no bottom depth), ``below_sea_floor`` (deeper than
    the bottom by more than ``depth_tolerance``, a fraction of the bottom depth) or ``plausible``.
    """
    max_bottom_depth = F.expr(
        "max(cell_value) FILTER (WHERE var_name = 'bottom_depth') AS deepest_bottom"
    )
    cells = (
        mask_missing_values(grid)
        .withColumns(grid_cell_columns("lat", "lon"))
        .groupBy(*CELL_KEYS)
    )
    cell_stats = cells.agg(max_bottom_depth, F.count("cell_value").alias("_values"))
    status = (
        F.when(F.isnull("_values"), "outside_grid")
        .when(F.col("_values") == 0, "on_land")
        .when(F.isnull("deepest_bottom"), "unknown_bottom")
        .when(
            F.col("depth_m") > F.col("deepest_bottom") * (1 + depth_tolerance),
            "below_sea_floor",
        )
        .otherwise("plausible")
    )
    joined = lookup_join(
        samples.withColumns(grid_cell_columns("latitude", "longitude")),
        cell_stats,
        CELL_KEYS,
    )
    return joined.withColumn("position_status", status).drop(*CELL_KEYS, "_values")


def diversity_correlations(
    samples: DataFrame, diversity: DataFrame, grid: DataFrame
) -> DataFrame:
    """Correlate Shannon diversity and richness with each grid variable, matching samples by cell and month.

    ``samples`` must have one row per ID. Grid values without a timestamp apply to every month.
    """
    monthly_totals = (
        known(grid)
        .withColumns(
            {**grid_cell_columns("lat", "lon"), "month": month_number("step_time")}
        )
        .groupBy("var_name", *CELL_KEYS, "month")
        .agg(F.sum("cell_value").alias("total"), F.count("*").alias("points"))
    )
    keyed_samples = (
        samples.join(diversity, "sample_id")
        .withColumns(grid_cell_columns("latitude", "longitude"))
        .withColumn(
            "month",
            F.explode(F.array(month_number(COLLECTION_TIME_COLUMN), F.lit(None))),
        )
    )
    sample_env_means = (
        lookup_join(keyed_samples, monthly_totals, [*CELL_KEYS, "month"], "inner")
        .groupBy("var_name", "sample_id", "shannon_diversity", "asv_count")
        .agg((F.sum("total") / F.sum("points")).alias("value"))
    )
    correlations = sample_env_means.groupBy("var_name").agg(
        F.count("*").alias("samples"),
        F.avg("value").alias("env_mean"),
        pearson("value", "shannon_diversity").alias("shannon_r"),
        pearson("value", "asv_count").alias("richness_r"),
    )
    return (
        grid.select("var_name")
        .distinct()
        .join(correlations, "var_name", "left")
        .fillna({"samples": 0})
    )
