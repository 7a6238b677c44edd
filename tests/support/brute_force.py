"""Brute-force reference implementations of logic that SQL cannot express, independent of Spark and the library."""

import csv
import io
import math
import re
import struct
import zlib
from collections import defaultdict
from collections.abc import Callable, Hashable, Iterable
from datetime import datetime, timedelta
from itertools import product
from statistics import fmean

import numpy as np

WHITESPACE = "".join(
    c for c in map(chr, range(0x3001)) if c.isspace() and c not in "\x1c\x1d\x1e\x1f"
)
NULL_MARKERS = (
    "|NA|N/A|NULL|-999|-9999|n/a|null|None|NaN|nan|-NaN|-nan|<NA>|#NA|#N/A|#N/A N/A|1.#IND|-1.#IND|1.#QNAN|-1.#QNAN"
).split("|")
REQUIRED_COLUMNS = "sample_id collection_date latitude longitude depth_m species image_ref asv_table_ref".split()


def number(cell: str | None) -> float | None:
    text = (cell or "").strip(WHITESPACE)
    try:
        return (
            float(text)
            if set(text) <= set("0123456789+-.eE") and math.isfinite(float(text))
            else None
        )
    except ValueError:
        return None


def time(cell: str | None) -> datetime | None:
    text = (cell or "").strip(WHITESPACE)
    if not re.fullmatch(
        r"\d{4}([-/])\d\d\1\d\d([ T]\d\d:\d\d:\d\d(Z|[+-]\d\d:\d\d)?)?", text, re.ASCII
    ):
        return None
    try:
        parsed = datetime(*map(int, re.findall(r"\d+", text[:19])))
    except ValueError:
        return None
    return parsed if 1678 <= parsed.year <= 2261 else None


def read_sheet(text: str) -> tuple[str, str | None, list[tuple]]:
    """Parse a CSV delivery and return its status, first missing column and validated records."""
    # Append a sentinel record to detect an unclosed quote, which would absorb it into the preceding cell.
    *records, sentinel = [
        r
        for r in csv.reader(
            io.StringIO(text.removeprefix("\ufeff") + "\nend", newline="")
        )
        if r
    ]
    if sentinel != ["end"] or any(len(record) > len(records[0]) for record in records):
        return "malformed", None, []
    if not records:
        return "empty", None, []
    header = [cell.strip(WHITESPACE) for cell in records[0]]
    positions = []
    for name in REQUIRED_COLUMNS:
        matches = [index for index, cell in enumerate(header) if cell.lower() == name]
        if not matches:
            return "missing_column", name, []
        positions.append(header.index(name) if name in header else matches[-1])
    return (
        "ok",
        None,
        [
            _validate_record([dict(enumerate(r)).get(p) for p in positions])
            for r in records[1:]
        ],
    )


def _validate_record(cells: list[str | None]) -> tuple:
    sample_id, date, latitude, longitude, depth, *rest = [
        None if cell in NULL_MARKERS else cell for cell in cells
    ]
    latitude, longitude, depth = map(number, (latitude, longitude, depth))
    violations = {
        "missing_sample_id": not (sample_id or "").strip(WHITESPACE),
        "invalid_latitude": latitude is None or not -90 <= latitude <= 90,
        "invalid_longitude": longitude is None or not -180 <= longitude <= 180,
        "invalid_collection_date": time(date) is None,
        "invalid_depth": depth is not None and depth < 0,
    }
    reasons = ";".join(reason for reason, violated in violations.items() if violated)
    return (
        sample_id,
        date,
        time(date),
        latitude,
        longitude,
        depth,
        *rest,
        reasons,
        not reasons,
    )


def _read_png_scanlines(data: bytes) -> tuple[np.ndarray, int] | None:
    try:
        file, chunks = io.BytesIO(data), []
        assert file.read(8) == b"\x89PNG\r\n\x1a\n"
        while not chunks or chunks[-1][0] != b"IEND":
            size, chunk_type = struct.unpack(">I4s", file.read(8))
            chunks.append((chunk_type, file.read(size)))
            assert struct.unpack(">I", file.read(4)) == (
                zlib.crc32(b"".join(chunks[-1])),
            )
        width, height, _, colour_type = struct.unpack_from(">IIBB", chunks[0][1])
        channels = {0: 1, 2: 3, 4: 2, 6: 4}[colour_type]
        raw = zlib.decompress(
            b"".join(body for chunk_type, body in chunks if chunk_type == b"IDAT")
        )
        scanlines = np.frombuffer(raw, np.uint8).reshape(height, 1 + width * channels)
        assert scanlines[:, 0].max() <= 4
        return scanlines, channels
    except (AssertionError, KeyError, ValueError, struct.error, zlib.error):
        return None


def is_readable(data: bytes) -> bool:
    return _read_png_scanlines(data) is not None


def decode_first_channel(data: bytes) -> np.ndarray:
    scanlines, channels = _read_png_scanlines(data)
    plane = [[0] * (1 + scanlines[0, 1::channels].size)]
    for scanline in scanlines:
        filter_type, decoded = int(scanline[0]), [0]
        for value, up_left, up in zip(
            scanline[1::channels].tolist(), plane[-1], plane[-1][1:]
        ):
            left = decoded[-1]
            paeth = filter_type == 4 and min(
                (left, up, up_left), key=lambda pixel: abs(left + up - up_left - pixel)
            )
            decoded.append(
                (value + (0, left, up, (left + up) // 2, paeth)[filter_type]) % 256
            )
        plane.append(decoded)
    return np.array(plane)[1:, 1:]


def _read_netcdf_variables(data: bytes) -> dict[str, dict]:
    """Read NetCDF variables sequentially, ignoring the offsets in the header."""
    file = io.BytesIO(data)

    def read(code: str, count: int = 1, aligned: bool = True) -> tuple:
        size = struct.calcsize(f">{count}{code}")
        values = struct.unpack(f">{count}{code}", file.read(size))
        file.read(-size % 4 if aligned else 0)
        return values

    def read_name() -> str:
        return b"".join(read("c", *read("I"))).decode()

    def read_type_code() -> str:
        return " bchifd"[read("I")[0]]

    def read_attributes() -> dict:
        attributes = {
            read_name(): read(read_type_code(), *read("I"))
            for _ in range(read("I", 2)[1])
        }
        return attributes | (
            {"units": b"".join(attributes["units"]).decode()}
            if "units" in attributes
            else {}
        )

    offset_code, (num_records,) = {b"CDF\1": "I", b"CDF\2": "Q"}[file.read(4)], read(
        "I"
    )
    dim_sizes = {read_name(): read("I")[0] for _ in range(read("I", 2)[1])}
    read_attributes()
    variables = {}
    for _ in range(read("I", 2)[1]):
        name, dims = read_name(), [
            list(dim_sizes)[index] for index in read("I", *read("I"))
        ]
        variables[name] = {
            **read_attributes(),
            "code": read_type_code(),
            "dims": dims,
            "is_data": name not in dim_sizes,
        }
        variables[name] |= {
            "shape": [dim_sizes[dim] or num_records for dim in dims],
            "values": (),
        }
        read("I")
        read(offset_code)
    record_vars = [
        v for v in variables.values() if v["dims"] and not dim_sizes[v["dims"][0]]
    ]
    for variable in [v for v in variables.values() if v not in record_vars]:
        variable["values"] = read(variable["code"], math.prod(variable["shape"]))
    for variable in record_vars * num_records:
        variable["values"] += read(
            variable["code"], math.prod(variable["shape"][1:]), len(record_vars) > 1
        )
    return variables


def read_grid_file(data: bytes) -> tuple[list[tuple], list[tuple]]:
    """Parse a NetCDF file and return its catalog rows and grid rows."""
    try:
        variables = _read_netcdf_variables(data)
    except (KeyError, struct.error):
        return [("", "unreadable", None, None, None)], []
    catalog, cells = [], []
    for name, v in variables.items():
        if v["is_data"]:
            catalog.append(
                (
                    name,
                    "ok",
                    ",".join(v["dims"]),
                    "x".join(map(str, v["shape"])),
                    v.get("units"),
                )
            )
        if set(v["dims"]) - {"time"} != {"lat", "lon"}:
            continue
        for indices, raw in zip(product(*map(range, v["shape"])), v["values"]):
            index = dict(zip(v["dims"], indices))
            coords = {
                dim: float(variables[dim]["values"][k]) for dim, k in index.items()
            }
            if "time" in coords:
                unit, origin = variables["time"]["units"].split(" since ")
                coords["time"] = datetime.fromisoformat(origin) + timedelta(
                    **{unit: coords["time"]}
                )
            missing = math.isnan(raw) or raw in v.get("_FillValue", ()) + v.get(
                "missing_value", ()
            )
            value = (
                None
                if missing
                else raw * v.get("scale_factor", [1.0])[0]
                + v.get("add_offset", [0.0])[0]
            )
            cells.append(
                (
                    name,
                    index.get("time"),
                    coords["lat"],
                    coords["lon"],
                    coords.get("time"),
                    value,
                )
            )
    return catalog or [("", "no_variables", None, None, None)], cells


def connected_components(
    nodes: Iterable[Hashable], neighbours: Callable[[Hashable], Iterable]
) -> list[set]:
    unvisited, components = set(nodes), []
    while unvisited:
        component = [unvisited.pop()]
        for node in component:
            discovered = unvisited.intersection(neighbours(node))
            unvisited -= discovered
            component.extend(discovered)
        components.append(set(component))
    return components


def fill_gaps(grid: list[tuple], iterations: int = 5) -> list[tuple]:
    def cell_key(key: tuple, dy: int = 0, dx: int = 0) -> tuple:
        return *key[:2], math.floor(8 * key[2]) + dy, math.floor(8 * key[3]) + dx

    rows_with_time = [row for row in grid if row[1] is not None]
    known = {
        row[:4]: (row[4], 0)
        for row in rows_with_time
        if row[4] is not None and math.isfinite(row[4])
    }
    sea_cells = {(name, lat, lon) for name, _, lat, lon in known}
    keys = [row[:4] for row in rows_with_time if (row[0], *row[2:4]) in sea_cells]
    for iteration in range(1, iterations + 1):
        by_cell = defaultdict(list)
        for key, (value, _) in known.items():
            by_cell[cell_key(key)].append(value)
        for key in set(keys) - set(known):
            neighbour_values = [
                v
                for step in ((0, 1), (0, -1), (1, 0), (-1, 0))
                for v in by_cell[cell_key(key, *step)]
            ]
            if neighbour_values:
                known[key] = (fmean(neighbour_values), iteration)
    return [(*key, *known.get(key, (None, None))) for key in keys]


def edit_distances(word: str, names: list[str]) -> np.ndarray:
    """Compute the Levenshtein distance from a word to each name using the full dynamic programming table."""
    width = max(map(len, names))
    letters = (
        np.array([name.ljust(width, "\x01") for name in names])
        .view(np.uint32)
        .reshape(len(names), width)
        .T
    )
    costs = np.repeat(np.arange(width + 1)[:, None], len(names), axis=1)
    for letter in word:
        prev, costs = costs, costs + 1
        for k in range(width):
            costs[k + 1] = np.minimum(
                np.minimum(costs[k + 1], costs[k] + 1),
                prev[k] + (letters[k] != ord(letter)),
            )
    return costs[list(map(len, names)), np.arange(len(names))]
