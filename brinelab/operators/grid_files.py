"""Read NetCDF files into a variable catalog or long-format grid rows.

Each input row is one file, with ``file_name`` and ``file_bytes``. A file too large for a single task has null
bytes, a ``file_uri`` and the number of ``parts`` to split it into; see ``sources.inputs.open_grid_files``.
"""

import math
import re
from collections.abc import Callable, Iterable, Iterator
from datetime import datetime
from itertools import islice

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from brinelab.operators.distribution import spread, task_count
from brinelab.sources.netcdf import (
    UnreadableGridError,
    Variable,
    read_values,
    read_variables,
)

_CATALOG_FIELDS = (
    "var_name string, status string, dims string, shape string, units string"
)
_ISSUE_FIELDS = "var_name string, status string, reason string"
_SLAB_FIELDS = (
    "var_name string, first_element bigint, stored array<double>, "
    "lats array<double>, lat_stride bigint, lons array<double>, lon_stride bigint, "
    "time_steps bigint, time_stride bigint, time_origin timestamp_ntz, elapsed_seconds array<double>, "
    "further_axes map<string, struct<stride: bigint, points: array<double>>>, "
    "fill_values array<double>, scale_factor double, add_offset double"
)
_GRID_DIMS = ("lat", "lon", "time")

_UNIT_SECONDS = {"day": 86_400, "hour": 3_600, "minute": 60, "second": 1}
_TIME_UNITS = re.compile(
    r"\s*(day|hour|minute|second)s?\s+since\s+(\d+)-(\d+)-(\d+)(?:[ T]+(\d+):(\d+)(?::(\d+))?)?",
    re.IGNORECASE,
)

_SLAB_VALUES = 250_000
_ROWS_PER_BATCH = 32


def catalog(files: DataFrame) -> DataFrame:
    """Return one row per data variable, or a single ``no_variables`` or ``unreadable`` status row for the file."""
    return _flat_map_files(
        spread(files), lambda file, _: _read_catalog_entries(file), _CATALOG_FIELDS
    )


def find_decode_issues(files: DataFrame) -> DataFrame:
    """Report everything that :func:`decode_field_rows` omits, with a ``status`` and ``reason``.

    File statuses are ``unreadable`` and ``no_variables``. Variable statuses are ``skipped`` and
    ``undecodable_time``; in the latter case the rows keep their ``time_idx`` but have a null ``step_time``.
    """
    return _flat_map_files(
        spread(files), lambda file, _: _find_file_issues(file), _ISSUE_FIELDS
    )


def decode_grid_rows(files: DataFrame, slab_values: int = _SLAB_VALUES) -> DataFrame:
    """Return one row per element of each variable whose only axes are ``lat``, ``lon`` and optionally ``time``."""
    return filter_surface_fields(decode_field_rows(files, slab_values))


def filter_surface_fields(fields: DataFrame) -> DataFrame:
    """Keep the rows of variables without extra axes, which have one value per location and time step."""
    return fields.where("coordinates IS NULL").drop("coordinates")


def decode_field_rows(files: DataFrame, slab_values: int = _SLAB_VALUES) -> DataFrame:
    """Return one row per element of each variable with ``lat``, ``lon`` and optionally ``time`` or extra axes.

    ``coordinates`` maps each extra axis, such as depth, to its coordinate value, or its index if it has none.
    Python only splits the files into slabs of raw values. The slabs are distributed across tasks, where Spark
    explodes them, assigns coordinates, masks fill values and applies scale and offset. Invalid files yield no rows.
    """

    def read_file_slabs(file: pa.NativeFile, row: dict) -> Iterator[dict]:
        return _read_slabs(
            file, slab_values, row.get("part_no", 0), row.get("parts", 1)
        )

    inline_files = spread(
        files.where("file_bytes IS NOT NULL").select("file_name", "file_bytes")
    )
    slabs = _flat_map_files(inline_files, read_file_slabs, _SLAB_FIELDS).repartition(
        "file_name", "var_name", "first_element"
    )
    if "file_uri" in files.columns:
        file_parts = files.where("file_uri IS NOT NULL").selectExpr(
            "file_name",
            "file_uri",
            "parts",
            "explode(sequence(0, parts - 1)) AS part_no",
        )
        slabs = slabs.union(
            _flat_map_files(
                file_parts.repartition(task_count(files.sparkSession)),
                read_file_slabs,
                _SLAB_FIELDS,
            )
        )

    step_time = (
        "time_origin + make_dt_interval(0, 0, 0, try_cast(seconds AS DECIMAL(17, 6)))"
    )
    is_missing = "isnan(value) OR array_contains(fill_values, value)"
    coordinate = "axis.points[element DIV axis.stride % size(axis.points)]"
    return (
        slabs.selectExpr(
            "*", f"transform(elapsed_seconds, seconds -> {step_time}) AS step_times"
        )
        .selectExpr("*", "posexplode(stored) AS (position, value)")
        .selectExpr("*", "first_element + position AS element")
        .selectExpr("*", "int(element DIV time_stride % time_steps) AS time_idx")
        .selectExpr(
            "file_name",
            "var_name",
            "time_idx",
            "lats[element DIV lat_stride % size(lats)] AS lat",
            "lons[element DIV lon_stride % size(lons)] AS lon",
            "step_times[time_idx] AS step_time",
            f"IF({is_missing}, NULL, value * scale_factor + add_offset) AS cell_value",
            f"transform_values(further_axes, (name, axis) -> {coordinate}) AS coordinates",
        )
    )


def _flat_map_files(
    files: DataFrame,
    read_fn: Callable[[pa.NativeFile, dict], Iterable[dict]],
    fields_ddl: str,
) -> DataFrame:
    """Apply ``read_fn`` to each open file and its input row, adding ``file_name`` to every output row."""
    schema = StructType.fromDDL(f"file_name string, {fields_ddl}")
    arrow_schema = to_arrow_schema(schema)

    def read_records(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            for row in batch.to_pylist():
                with _open_file(row) as file:
                    yield from (
                        {"file_name": row["file_name"], **record}
                        for record in read_fn(file, row)
                    )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        records = read_records(batches)
        while chunk := list(islice(records, _ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(chunk, arrow_schema)

    return files.mapInArrow(process_partition, schema)


def _open_file(row: dict) -> pa.NativeFile:
    if row.get("file_uri"):
        filesystem, path = fs.FileSystem.from_uri(row["file_uri"])
        return filesystem.open_input_file(path)
    return pa.BufferReader(row["file_bytes"] or b"")


def _read_catalog_entries(file: pa.NativeFile) -> list[dict]:
    try:
        variables = read_variables(file)
    except UnreadableGridError:
        return [{"var_name": "", "status": "unreadable"}]
    entries = [
        {
            "var_name": name,
            "status": "ok",
            "dims": ",".join(variable.dims),
            "shape": "x".join(map(str, variable.shape)),
            "units": _get_units(variable),
        }
        for name, variable in variables.items()
        if not variable.is_coordinate
    ]
    return entries or [{"var_name": "", "status": "no_variables"}]


def _find_file_issues(file: pa.NativeFile) -> Iterator[dict]:
    try:
        variables = read_variables(file)
    except UnreadableGridError as error:
        yield {"var_name": "", "status": "unreadable", "reason": str(error)}
        return
    axes = _read_axes(file, variables)
    data_vars = {
        name: variable
        for name, variable in variables.items()
        if not variable.is_coordinate
    }
    if not data_vars:
        yield {
            "var_name": "",
            "status": "no_variables",
            "reason": "the file holds nothing but coordinates",
        }
    units = _get_units(variables["time"]) if "time" in axes else None
    for name, variable in data_vars.items():
        if reason := _get_skip_reason(variable, axes):
            yield {"var_name": name, "status": "skipped", "reason": reason}
        elif "time" in variable.dims and not _parse_time_axis(axes.get("time"), units):
            reason = (
                f"unknown time units {units!r}"
                if units
                else "there is no time coordinate with units"
            )
            yield {"var_name": name, "status": "undecodable_time", "reason": reason}


def _read_axes(
    file: pa.NativeFile, variables: dict[str, Variable]
) -> dict[str, np.ndarray]:
    numeric_coords = {
        name: v
        for name, v in variables.items()
        if v.dims == (name,) and v.dtype.kind != "S"
    }
    return {
        name: read_values(file, variable, 0, variable.size)
        for name, variable in numeric_coords.items()
    }


def _get_skip_reason(variable: Variable, axes: dict[str, np.ndarray]) -> str | None:
    if variable.dtype.kind == "S":
        return "it holds text"
    if not {"lat", "lon"} <= axes.keys() & variable.dims:
        return "it does not lie over the coordinates lat and lon"
    if len(set(variable.dims)) < len(variable.dims):
        return "it has one axis twice"
    return None


def _read_slabs(
    file: pa.NativeFile, slab_values: int, part_no: int, num_parts: int
) -> Iterator[dict]:
    """Yield the slabs assigned to this part: contiguous raw values plus the metadata needed to decode them."""
    try:
        variables = read_variables(file)
    except UnreadableGridError:
        return
    axes = _read_axes(file, variables)
    time_metadata = (
        _parse_time_axis(axes["time"], _get_units(variables["time"]))
        if "time" in axes
        else {}
    )
    data_vars = {
        name: v for name, v in variables.items() if not _get_skip_reason(v, axes)
    }
    slab_starts = (
        (name, v, start)
        for name, v in data_vars.items()
        for start in range(0, v.size, slab_values)
    )
    for name, variable, start in islice(slab_starts, part_no, None, num_parts):
        dim_sizes = dict(zip(variable.dims, variable.shape))
        strides = {
            dim: math.prod(variable.shape[axis + 1 :])
            for axis, dim in enumerate(variable.dims)
        }
        extra_axes = [
            (
                dim,
                (
                    strides[dim],
                    (
                        axes[dim]
                        if dim in axes
                        else np.arange(dim_sizes[dim], dtype=float)
                    ),
                ),
            )
            for dim in variable.dims
            if dim not in _GRID_DIMS
        ]
        yield {
            "var_name": name,
            "first_element": start,
            "stored": read_values(
                file, variable, start, min(start + slab_values, variable.size)
            ),
            "lats": axes["lat"],
            "lons": axes["lon"],
            "time_steps": dim_sizes.get("time"),
            **{f"{dim}_stride": strides.get(dim) for dim in _GRID_DIMS},
            "further_axes": extra_axes or None,
            **time_metadata,
            "fill_values": _get_numeric_attribute(variable, "_FillValue")
            + _get_numeric_attribute(variable, "missing_value"),
            "scale_factor": (_get_numeric_attribute(variable, "scale_factor") or [1.0])[
                0
            ],
            "add_offset": (_get_numeric_attribute(variable, "add_offset") or [0.0])[0],
        }


def _parse_time_axis(times: np.ndarray, units: str | None) -> dict:
    """Return the time origin and each step's elapsed seconds, or an empty dict if the units cannot be parsed."""
    match = _TIME_UNITS.match(units or "")
    if not match:
        return {}
    unit, *origin = match.groups("0")
    try:
        return {
            "time_origin": datetime(*map(int, origin)),
            "elapsed_seconds": times * _UNIT_SECONDS[unit.lower()],
        }
    except (OverflowError, ValueError):
        return {}


def _get_units(variable: Variable) -> str | None:
    units = variable.attributes.get("units")
    return units if isinstance(units, str) else None


def _get_numeric_attribute(variable: Variable, attribute: str) -> list[float]:
    values = variable.attributes.get(attribute)
    return values.astype(float).tolist() if isinstance(values, np.ndarray) else []
