"""Pack sparse matrix cells into one row per group, with a sorted ``asv_id`` array and one array per value column.

A packed row stores its group key once, so it is much smaller to shuffle or sort than the long format. Tasks pack
their input chunk by chunk into partial groups, which are merged after a single shuffle. Memory use in both steps is
bounded by one chunk plus one group's distinct features. The input need not be sorted, but clustering rows by group
produces fewer partial groups.
"""

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

# Maps each value column to the aggregate function applied to duplicate cells: "sum", "min" or "max".
AggregationSpec = Mapping[str, str]

SUM_READS: AggregationSpec = {"n": "sum"}

# Number of cells that a task packs or merges at a time.
CHUNK_CELLS = 250_000


def is_packed(rows: DataFrame) -> bool:
    """Return whether the DataFrame is in packed format rather than long format."""
    return isinstance(rows.schema["asv_id"].dataType, ArrayType)


def pack(
    cells: DataFrame, keys: Sequence[str], aggregations: AggregationSpec = SUM_READS
) -> DataFrame:
    """Pack into one row per ``keys`` group, aggregating duplicate cells. Packed input is returned unchanged."""
    return (
        cells
        if is_packed(cells)
        else merge_partial_groups(
            pack_within_partitions(cells, keys, aggregations), keys, aggregations
        )
    )


def unpack(rows: DataFrame) -> DataFrame:
    """Explode packed rows into one row per cell. Long-format input is returned unchanged."""
    if not is_packed(rows):
        return rows
    array_cols = [
        field.name for field in rows.schema if isinstance(field.dataType, ArrayType)
    ]
    return rows.select(
        *rows.drop(*array_cols).columns,
        F.inline(F.arrays_zip(*array_cols)).alias(*array_cols),
    )


def pack_within_partitions(
    cells: DataFrame, keys: Sequence[str], aggregations: AggregationSpec = SUM_READS
) -> DataFrame:
    """Pack cells without a shuffle. A group, or even a single cell, may appear in multiple output rows."""
    chunk_cells = CHUNK_CELLS

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in rebatch_by_cell_count(batches, chunk_cells):
            yield _aggregate_cells(
                chunk.select(keys), np.arange(len(chunk)), chunk, aggregations
            )

    schema_template = cells.groupBy("asv_id").agg(
        F.count("*"),
        *[F.expr(f"{func}({name}) AS {name}") for name, func in aggregations.items()],
    )
    cells = cells.select(
        *keys,
        "asv_id",
        *[
            F.col(name).cast(schema_template.schema[name].dataType)
            for name in aggregations
        ],
    )
    array_cols = [F.array(name).alias(name) for name in ("asv_id", *aggregations)]
    return cells.mapInArrow(pack_partition, cells.select(*keys, *array_cols).schema)


def merge_partial_groups(
    partials: DataFrame, keys: Sequence[str], aggregations: AggregationSpec = SUM_READS
) -> DataFrame:
    """Merge packed partial groups into one row per group."""
    chunk_cells = CHUNK_CELLS

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending = []
        for chunk in rebatch_by_cell_count(batches, chunk_cells):
            groups = merge_packed_batches(
                _concat_batches([*pending, chunk]), keys, aggregations
            )
            pending = [groups.slice(len(groups) - 1)]
            if len(groups) > 1:
                yield groups.slice(0, len(groups) - 1)
        yield from pending

    partials = partials.select(*keys, "asv_id", *aggregations)
    return (
        partials.repartition(*keys)
        .sortWithinPartitions(*keys)
        .mapInArrow(merge_partition, partials.schema)
    )


def merge_packed_batches(
    partials: pa.RecordBatch,
    keys: Sequence[str],
    aggregations: AggregationSpec = SUM_READS,
) -> pa.RecordBatch:
    """Merge partial groups within an Arrow batch, returning groups in order of first appearance."""
    cells = pa.record_batch(
        {name: partials[name].flatten() for name in ("asv_id", *aggregations)}
    )
    parent_indices = np.repeat(
        np.arange(len(partials)), partials["asv_id"].value_lengths().to_numpy()
    )
    return _aggregate_cells(
        partials.select(keys), parent_indices, cells, aggregations
    ).cast(partials.schema)


def rebatch_by_cell_count(
    batches: Iterator[pa.RecordBatch], cells: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch long or packed rows to a target cell count, exceeding it only to avoid splitting a row."""
    buffer, remaining = [], cells
    for batch in batches:
        while len(batch):
            features = batch["asv_id"]
            sizes = (
                features.value_lengths().to_numpy()
                if pa.types.is_list(features.type)
                else np.ones(len(batch))
            )
            head = batch.slice(0, np.searchsorted(sizes.cumsum(), remaining) + 1)
            buffer.append(head)
            batch = batch.slice(len(head))
            remaining = remaining - sizes[: len(head)].sum()
            if remaining <= 0:
                chunk = _concat_batches(buffer)
                buffer = []
                remaining = cells
                yield chunk
    if buffer:
        yield _concat_batches(buffer)


def dictionary_encode_sorted(features: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a sorted dictionary of the distinct features, and the dictionary index of each input element."""
    encoded = features.dictionary_encode()
    order = pc.sort_indices(encoded.dictionary)
    return (
        encoded.dictionary.take(order),
        np.argsort(order.to_numpy()).astype(np.int32)[encoded.indices.to_numpy()],
    )


def _concat_batches(batches: Sequence[pa.RecordBatch]) -> pa.RecordBatch:
    (batch,) = pa.Table.from_batches(batches).combine_chunks().to_batches()
    return batch


def _aggregate_cells(
    keys: pa.RecordBatch,
    parent_indices: np.ndarray,
    cells: pa.RecordBatch,
    aggregations: AggregationSpec,
) -> pa.RecordBatch:
    """Aggregate and pack ``cells`` by group. ``parent_indices`` maps each cell to its row in ``keys``."""
    group_ids = np.zeros(len(keys), np.int64)
    for key in keys.columns:
        encoded = key.dictionary_encode(null_encoding="encode")
        group_ids = pd.factorize(
            group_ids * len(encoded.dictionary) + encoded.indices.to_numpy()
        )[0]
    first_rows = np.unique(group_ids, return_index=True)[1]
    features, feature_codes = dictionary_encode_sorted(cells["asv_id"])

    table = pa.table(
        {"_cell": group_ids[parent_indices] * len(features) + feature_codes}
        | {name: _widen_for_sum(cells[name]) for name in aggregations}
    )
    aggregated = table.group_by("_cell", use_threads=False).aggregate(
        list(aggregations.items())
    )
    aggregated = aggregated.take(np.argsort(aggregated["_cell"].to_numpy()))
    output_group_ids, output_codes = np.divmod(
        aggregated["_cell"].to_numpy(), len(features)
    )
    values = [
        aggregated[f"{name}_{func}"].combine_chunks().cast(cells[name].type)
        for name, func in aggregations.items()
    ]
    offsets = np.searchsorted(output_group_ids, np.arange(len(first_rows) + 1)).astype(
        np.int32
    )
    arrays = [
        pa.ListArray.from_arrays(offsets, column)
        for column in (features.take(output_codes), *values)
    ]
    return pa.record_batch(
        [*keys.take(first_rows).columns, *arrays],
        [*keys.schema.names, "asv_id", *aggregations],
    )


def _widen_for_sum(values: pa.Array) -> pa.Array:
    """Widen integers to decimal if their sum may overflow, so the cast back fails instead of Arrow wrapping silently."""
    if not pa.types.is_integer(values.type):
        return values
    max_abs = max(abs(bound or 0) for bound in pc.min_max(values).as_py().values())
    return values if max_abs * len(values) < 2**63 else values.cast(pa.decimal128(38))
