"""Builders for small synthetic test tables and files."""

import struct
import zlib
from collections.abc import Sequence
from datetime import datetime

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from brinelab.operators.cleaning import clean_samples
from brinelab.sources.tables import SCHEMAS

DEFAULT_DELIVERED_AT = datetime(2023, 6, 1, 12)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}
_VALID_ROW = {
    "collection_date": "2023-05-01",
    "latitude": "-10.5",
    "longitude": "70.25",
    "depth_m": "30",
    "species": "Aus bus",
    "image_ref": None,
    "asv_table_ref": "run_1.tsv",
    "notes": None,
    "received_at": DEFAULT_DELIVERED_AT,
}


def make_arrow_table(rows: Sequence[tuple], schema: str) -> pa.Table:
    """Build an Arrow table from rows. ``schema`` is a known table name or a simple DDL string."""
    fields = [field.split() for field in SCHEMAS.get(schema, schema).split(", ")]
    columns = zip(*rows) if rows else [()] * len(fields)
    return pa.table(
        {
            name: pa.array(values, _ARROW_TYPES[dtype])
            for (name, dtype), values in zip(fields, columns)
        }
    )


def make_df(spark: SparkSession, rows: Sequence[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(rows, schema), SCHEMAS.get(schema, schema)
    )


def make_register_rows(*overrides: dict, first_row_no: int = 1) -> list[tuple]:
    """Build one raw row per dict of overrides, defaulting to a valid sample with a unique ID."""
    numbered = enumerate(overrides, first_row_no)
    return [
        tuple({"row_no": no, "sample_id": f"S{no}", **_VALID_ROW, **fields}.values())
        for no, fields in numbered
    ]


def register(spark: SparkSession, *overrides: dict) -> DataFrame:
    return make_df(spark, make_register_rows(*overrides), "samples_raw")


def samples(spark: SparkSession, *overrides: dict) -> DataFrame:
    return clean_samples(register(spark, *overrides))


def counts(
    spark: SparkSession, profiles: dict[str, dict[str, int]], run: str = "run_1.tsv"
) -> DataFrame:
    rows = [
        (sample, asv, n, run, DEFAULT_DELIVERED_AT)
        for sample, profile in profiles.items()
        for asv, n in profile.items()
    ]
    return make_df(spark, rows, "asv_counts")


def make_text_files_df(
    spark: SparkSession,
    texts: dict[str, str],
    delivered_at: datetime = DEFAULT_DELIVERED_AT,
) -> DataFrame:
    return make_df(
        spark,
        [(name, delivered_at, text) for name, text in texts.items()],
        "sample_files",
    )


def image_files(spark: SparkSession, files: dict[str, bytes]) -> DataFrame:
    return make_df(
        spark,
        [(name, DEFAULT_DELIVERED_AT, data) for name, data in files.items()],
        "image_files",
    )


def make_png_chunk(chunk_type: bytes, body: bytes) -> bytes:
    return (
        struct.pack(">I", len(body))
        + chunk_type
        + body
        + struct.pack(">I", zlib.crc32(chunk_type + body))
    )


def make_png_from_stream(
    width: int, height: int, colour_type: int, stream: bytes, depth: int = 8
) -> bytes:
    """Build a PNG from an arbitrary pixel stream, split across two IDAT chunks preceded by a tEXt chunk."""
    header = struct.pack(">IIBBBBB", width, height, depth, colour_type, 0, 0, 0)
    chunks = [
        (b"IHDR", header),
        (b"tEXt", b"k\0v"),
        (b"IDAT", stream[:7]),
        (b"IDAT", stream[7:]),
        (b"IEND", b""),
    ]
    return b"\x89PNG\r\n\x1a\n" + b"".join(
        make_png_chunk(chunk_type, body) for chunk_type, body in chunks
    )


def make_png_file(pixels: np.ndarray, filters: Sequence[int] = (0,)) -> bytes:
    """Encode pixels as a PNG, cycling through the given filter types row by row."""
    pixels = np.atleast_3d(pixels).astype(int)
    height, width, channels = pixels.shape
    padded = np.pad(pixels, ((1, 0), (1, 0), (0, 0)))
    left = padded[1:, :-1]
    up = padded[:-1, 1:]
    up_left = padded[:-1, :-1]
    neighbours = np.stack([left, up, up_left])
    paeth = np.choose(
        np.abs(left + up - up_left - neighbours).argmin(axis=0), neighbours
    )
    predictors = [0 * pixels, left, up, (left + up) // 2, paeth]
    row_filters = np.resize(filters, height).tolist()
    rows = [
        bytes([f]) + (pixels[y] - predictors[f][y]).astype(np.uint8).tobytes()
        for y, f in enumerate(row_filters)
    ]
    return make_png_from_stream(
        width, height, {1: 0, 2: 4, 3: 2, 4: 6}[channels], zlib.compress(b"".join(rows))
    )


def make_netcdf_file(
    variables: dict[str, tuple], version: int = 1, record_dim: str | None = None
) -> bytes:
    """Build a classic NetCDF file from a ``name: (dims, values, attributes)`` mapping."""
    type_codes = {"i1": 1, "S1": 2, "i2": 3, "i4": 4, "f4": 5, "f8": 6}

    def pad(raw: bytes) -> bytes:
        return raw + b"\0" * (-len(raw) % 4)

    def pack_ints(*values: int) -> bytes:
        return struct.pack(f">{len(values)}I", *values)

    def pack_name(text: str) -> bytes:
        return pack_ints(len(text.encode())) + pad(text.encode())

    def pack_list(tag: int, entries: list[bytes]) -> bytes:
        return pack_ints(tag if entries else 0, len(entries)) + b"".join(entries)

    def pack_array(values: np.ndarray) -> bytes:
        return values.astype(values.dtype.newbyteorder(">")).tobytes()

    def pack_attribute(key: str, value: object) -> bytes:
        values = (
            np.frombuffer(value.encode(), "S1")
            if isinstance(value, str)
            else np.atleast_1d(value)
        )
        return (
            pack_name(key)
            + pack_ints(type_codes[values.dtype.str[1:]], values.size)
            + pad(pack_array(values))
        )

    dim_sizes = {
        dim: size
        for dims, values, _ in variables.values()
        for dim, size in zip(dims, values.shape)
    }
    record_vars = [
        key for key, (dims, _, _) in variables.items() if dims[:1] == (record_dim,)
    ]
    blocks = {
        key: pad(pack_array(values))
        for key, (_, values, _) in variables.items()
        if key not in record_vars
    }
    pad_record = bytes if len(record_vars) == 1 else pad
    records = [
        {
            key: pad_record(pack_array(variables[key][1][step : step + 1]))
            for key in record_vars
        }
        for step in range(dim_sizes.get(record_dim, 0))
    ]
    sizes = {
        key: len(raw) for key, raw in (blocks | (records[0] if records else {})).items()
    }

    def pack_header(data_offset: int) -> bytes:
        offsets = dict(
            zip(sizes, (data_offset + np.cumsum([0, *sizes.values()])).tolist())
        )
        var_entries = [
            pack_name(key)
            + pack_ints(len(dims), *map(list(dim_sizes).index, dims))
            + pack_list(12, [pack_attribute(*item) for item in attributes.items()])
            + pack_ints(type_codes[values.dtype.str[1:]], sizes.get(key, 0))
            + offsets.get(key, data_offset).to_bytes(4 * version)
            for key, (dims, values, attributes) in variables.items()
        ]
        dim_entries = [
            pack_name(dim) + pack_ints(0 if dim == record_dim else size)
            for dim, size in dim_sizes.items()
        ]
        return (
            b"CDF%c" % version
            + pack_ints(len(records))
            + pack_list(10, dim_entries)
            + pack_list(12, [])
            + pack_list(11, var_entries)
        )

    return pack_header(len(pack_header(0))) + b"".join(
        raw for part in (blocks, *records) for raw in part.values()
    )
