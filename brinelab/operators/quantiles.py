"""Compute exact order statistics for many columns without sorting or shuffling their values.

Each scan builds a histogram of the range containing a target rank using map-side aggregation, then narrows the range
to the bin containing that rank. The search converges in a few scans, each of which collects only one row per rank.
"""

import json
from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_BINS = 2048
_RANGES_SCHEMA = "array<array<struct<low: double, high: double, below: bigint, ranks: array<bigint>>>>"


class RankSearch(NamedTuple):
    """Search bounds ``[low, high]`` for a column's value at zero-based ``rank``; ``below`` counts values under ``low``."""

    position: int
    rank: int
    low: float
    high: float
    below: int = 0


def find_values_at_ranks(
    values: DataFrame, searches: Iterable[RankSearch]
) -> dict[tuple[int, int], float]:
    """Return the value for each requested position and rank. Scans ``values`` (``position``, ``value``) multiple times."""
    results, searches = {}, list(searches)
    while searches:
        results |= {(search.position, search.rank): search.low for search in searches}
        unresolved = [search for search in searches if search.low < search.high]
        searches = _narrow_searches(values, unresolved) if unresolved else []
    return results


def _narrow_searches(
    values: DataFrame, searches: Sequence[RankSearch]
) -> list[RankSearch]:
    ranges_by_column = [
        {} for _ in range(max(search.position for search in searches) + 1)
    ]
    for position, rank, low, high, below in searches:
        ranges_by_column[position].setdefault(
            below, {"low": low, "high": high, "below": below, "ranks": []}
        )
        ranges_by_column[position][below]["ranks"].append(rank)
    ranges = F.get(
        F.from_json(
            F.lit(json.dumps([list(column.values()) for column in ranges_by_column])),
            _RANGES_SCHEMA,
        ),
        "position",
    )

    # Bin wide ranges on a log scale so that extreme outliers do not require extra scans.
    is_wide = "high - low >= greatest(abs(low), abs(high), 2) / 2"
    value, low, high = (
        F.expr(
            f"IF({is_wide}, signum({name}) * least(log1p(abs({name})), 710), {name})"
        )
        for name in ("value", "low", "high")
    )
    cumulative_count = F.sum("size").over(
        Window.partitionBy("position", "range_no").orderBy("bin")
    )
    bins = (
        values.select("*", F.posexplode(ranges).alias("range_no", "range"))
        .select("position", "range_no", "value", "range.low", "range.high")
        .filter("value BETWEEN low AND high")
        .groupBy(
            "position",
            "range_no",
            F.floor((value - low) / (high - low) * _BINS).alias("bin"),
        )
        .agg(
            F.count("*").alias("size"),
            F.min("value").alias("low"),
            F.max("value").alias("high"),
        )
        .withColumn(
            "below",
            F.get(ranges, "range_no")["below"] + cumulative_count - F.col("size"),
        )
        .withColumn("rank", F.explode(F.get(ranges, "range_no")["ranks"]))
        .filter("rank >= below AND rank < below + size")
    )
    return [RankSearch(*row) for row in bins.select(*RankSearch._fields).collect()]
