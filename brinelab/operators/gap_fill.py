"""Fill cloud gaps in environmental fields by iteratively interpolating from neighbouring cells."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brinelab.operators.grid import (
    CELL_KEYS,
    FIELD_KEYS,
    grid_cell_columns,
    known,
    mask_missing_values,
    filter_with_time_step,
)
from brinelab.operators.joins import lookup_join

_TILE_KEYS = [*FIELD_KEYS, "tile_y", "tile_x"]
_FILL_SCHEMA = "var_name string, step_time timestamp_ntz, cell_y bigint, cell_x bigint, cell_value double, filled_round int"


def fill_gaps(grid: DataFrame, iterations: int = 5, tile_side: int = 128) -> DataFrame:
    """Fill missing values with the mean of their non-missing 4-connected neighbours, over ``iterations`` passes.

    ``filled_round`` is 0 for original values, the iteration number for filled rows, and null for unfilled rows.
    Points where a variable never has a value are treated as land and excluded.

    Values propagate one cell per iteration, so a tile with a halo of ``iterations`` cells can be processed
    independently. This needs one shuffle into tiles instead of one join per iteration.
    """
    point_keys = ["var_name", "lat", "lon"]
    df = (
        filter_with_time_step(grid)
        .select(*FIELD_KEYS, "lat", "lon", "cell_value")
        .withColumns(grid_cell_columns("lat", "lon"))
    )
    observed = known(df)
    gaps = lookup_join(
        mask_missing_values(df).filter("cell_value IS NULL"),
        observed.select(*point_keys).distinct(),
        point_keys,
        "left_semi",
    )

    cells = (
        observed.unionByName(gaps)
        .groupBy(*FIELD_KEYS, *CELL_KEYS)
        .agg(
            F.coalesce(F.sum("cell_value"), F.lit(0.0)).alias("total"),
            F.count("cell_value").alias("known"),
            F.count_if(F.isnull("cell_value")).alias("missing"),
        )
    )
    for axis in "yx":
        first, last = [
            F.floor((F.col(f"cell_{axis}") + offset) / tile_side)
            for offset in (-iterations, iterations)
        ]
        cells = cells.withColumn(f"tile_{axis}", F.explode(F.sequence(first, last)))

    def fill_tile(tile: pa.Table) -> pa.Table:
        return _fill_tile(tile, iterations, tile_side)

    # Only tiles with both missing and observed values can be filled.
    tile_window = Window.partitionBy(*_TILE_KEYS)
    fillable = (F.max("missing").over(tile_window) > 0) & (
        F.max("known").over(tile_window) > 0
    )
    cells = cells.withColumn("fillable", fillable).filter("fillable")
    fill_values = cells.groupBy(*_TILE_KEYS).applyInArrow(fill_tile, _FILL_SCHEMA)
    filled = lookup_join(
        gaps.drop("cell_value"), fill_values, [*FIELD_KEYS, *CELL_KEYS]
    )
    return (
        observed.withColumn("filled_round", F.lit(0))
        .unionByName(filled)
        .drop(*CELL_KEYS)
    )


def _fill_tile(tile: pa.Table, iterations: int, side: int) -> pa.Table:
    """Fill gaps in one tile and its halo, returning only the filled cells inside the tile."""
    y, x = [
        tile[f"cell_{axis}"].to_numpy() - tile[f"tile_{axis}"][0].as_py() * side
        for axis in "yx"
    ]
    in_tile = (y >= 0) & (y < side) & (x >= 0) & (x < side)

    # Map each position to its row index. Absent cells point to a zero sentinel appended after the last row.
    y, x = y - y.min() + 1, x - x.min() + 1
    row_index = np.full((y.max() + 2, x.max() + 2), len(tile))
    row_index[y, x] = np.arange(len(tile))
    neighbours = np.stack(
        [
            row_index[y - 1, x],
            row_index[y + 1, x],
            row_index[y, x - 1],
            row_index[y, x + 1],
        ],
        axis=1,
    )

    total, count = [np.append(tile[name].to_numpy(), 0) for name in ("total", "known")]
    missing = tile["missing"].to_numpy()
    value = np.zeros(len(tile))
    filled_round = np.zeros(len(tile), np.int32)
    for iteration in range(1, iterations + 1):
        gaps = np.flatnonzero((missing > 0) & (filled_round == 0))
        frontier = gaps[count[neighbours[gaps]].any(axis=1)]
        value[frontier] = total[neighbours[frontier]].sum(axis=1) / count[
            neighbours[frontier]
        ].sum(axis=1)
        filled_round[frontier] = iteration
        total[frontier] += value[frontier] * missing[frontier]
        count[frontier] += missing[frontier]

    columns = {
        **{name: tile[name] for name in (*FIELD_KEYS, *CELL_KEYS)},
        "cell_value": value,
        "filled_round": filled_round,
    }
    return pa.table(columns).filter(in_tile & (filled_round > 0))
