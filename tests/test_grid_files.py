"""Tests that synthetic NetCDF files decode to exactly the values written to them."""

from datetime import datetime
from itertools import permutations, product

import numpy as np
import pyarrow as pa
import pytest

from brinelab.operators import grid, grid_files
from brinelab.plans import environment
from brinelab.sources import inputs, netcdf
from tests.support.builders import make_df, make_netcdf_file
from tests.support.compare import assert_same_rows, collect_rows

AXES = ("time", "lat", "lon")
LATS = np.array([2.5, 0.125, -1.0], "f4")
LONS = np.array([70.0, 70.5, 71.0, 71.5, 72.0])
TIME_STEPS = [datetime(2023, 9, 3), datetime(2023, 9, 4, 12)]
PACKED_VALUES = np.arange(30, dtype="i2").reshape(2, 3, 5)
SCALE = np.float32(0.1)
PACKING_ATTRS = {
    "scale_factor": SCALE,
    "add_offset": 5.0,
    "_FillValue": np.int16(7),
    "missing_value": np.int16([8, 9]),
}
SPATIAL_COORDS = {"lat": (("lat",), LATS, {}), "lon": (("lon",), LONS, {})}


def make_packed_file(
    order=AXES, units="days since 2023-09-03", times=(0, 1.5), **file_options
):
    values = PACKED_VALUES.transpose([AXES.index(axis) for axis in order])
    time_coord = (("time",), np.array(times, "f8"), {"units": units})
    return make_netcdf_file(
        {
            "time": time_coord,
            **SPATIAL_COORDS,
            "oxygen": (order, values, {**PACKING_ATTRS, "units": "mmol m-3"}),
        },
        **file_options,
    )


def expected_unpacked_rows(file_name):
    return [
        (
            file_name,
            "oxygen",
            t,
            float(LATS[y]),
            LONS[x],
            TIME_STEPS[t],
            None if n in (7, 8, 9) else int(n) * float(SCALE) + 5,
        )
        for (t, y, x), n in np.ndenumerate(PACKED_VALUES)
    ]


@pytest.mark.parametrize("slab_values", [7, 1000])
def test_decoding_is_independent_of_layout_and_time_units(spark, slab_values):
    files = {"-".join(order): make_packed_file(order) for order in permutations(AXES)}
    files["records"] = make_packed_file(record_dim="time", version=2)
    files["hours"] = make_packed_file(
        units="hours since 2023-09-02 12:00:00", times=(12, 48), record_dim="time"
    )
    files["seconds"] = make_packed_file(
        units="seconds since 1970-1-1T00:00", times=(1693699200, 1693828800)
    )
    decoded_df = grid_files.decode_grid_rows(
        make_df(spark, list(files.items()), "env_files"), slab_values
    )
    assert_same_rows(
        decoded_df,
        [row for name in files for row in expected_unpacked_rows(name)],
        tolerance=0,
    )


def test_large_files_are_only_read_in_chunks(spark, configure, tmp_path):
    small = make_netcdf_file(SPATIAL_COORDS)
    large = make_packed_file(record_dim="time")
    (tmp_path / "small.nc").write_bytes(small)
    (tmp_path / "large 100%.nc").write_bytes(large)
    configure({"spark.sql.sources.binaryFile.maxLength": str(len(small))})
    files_df = inputs.open_grid_files(spark, str(tmp_path), part_bytes=len(small))

    assert files_df.filter("parts > 2").select("file_name").count() == 1
    status_df = grid_files.catalog(files_df).select("file_name", "status")
    assert_same_rows(status_df, [("small.nc", "no_variables"), ("large 100%.nc", "ok")])
    assert_same_rows(
        grid_files.decode_grid_rows(files_df, slab_values=4),
        expected_unpacked_rows("large 100%.nc"),
        tolerance=0,
    )


def test_catalogs_and_decodes_edge_case_files(spark):
    slope = np.where(np.eye(3, 5), np.nan, 1).astype("f4")
    non_grid_vars = {
        "crs": ((), np.array(4, "i4"), {}),
        "profile": (("lat",), LATS, {"units": "m"}),
    }
    files = {
        "static": make_netcdf_file(
            {**SPATIAL_COORDS, **non_grid_vars, "slope": (("lat", "lon"), slope, {})}
        ),
        "no_records": make_netcdf_file(
            {**SPATIAL_COORDS, "oxygen": (AXES, PACKED_VALUES[:0], {})},
            record_dim="time",
        ),
        "no_clock": make_netcdf_file(
            {**SPATIAL_COORDS, "oxygen": (AXES, PACKED_VALUES, {})}, record_dim="time"
        ),
        "bare": make_netcdf_file(SPATIAL_COORDS),
        "cut": make_packed_file()[:-4],
        "foreign": b"\x89HDF\r\n\x1a\n",
    }
    files_df = make_df(spark, list(files.items()), "env_files")
    assert_same_rows(
        grid_files.catalog(files_df),
        [
            ("static", "crs", "ok", "", "", None),
            ("static", "profile", "ok", "lat", "3", "m"),
            ("static", "slope", "ok", "lat,lon", "3x5", None),
            ("no_records", "oxygen", "ok", "time,lat,lon", "0x3x5", None),
            ("no_clock", "oxygen", "ok", "time,lat,lon", "2x3x5", None),
            ("bare", "", "no_variables", None, None, None),
            ("cut", "", "unreadable", None, None, None),
            ("foreign", "", "unreadable", None, None, None),
        ],
    )
    cells = collect_rows(
        grid_files.decode_grid_rows(files_df).select(
            "var_name", "time_idx", "step_time", "cell_value"
        )
    )
    expected_slope_rows = [("slope", None, None, None)] * 3 + [
        ("slope", None, None, 1.0)
    ] * 12
    assert_same_rows(
        cells,
        expected_slope_rows + [("oxygen", n // 15, None, float(n)) for n in range(30)],
    )


@pytest.mark.parametrize("record_dim", [None, "time"])
def test_file_truncated_before_end_of_data_is_unreadable(record_dim):
    data = make_packed_file(record_dim=record_dim).rstrip(b"\0")
    for length in range(len(data)):
        with pytest.raises(netcdf.UnreadableGridError):
            netcdf.read_variables(pa.BufferReader(data[:length]))


def test_single_byte_corruption_does_not_fail_job(spark):
    data = make_packed_file(record_dim="time", version=2)
    mutations = product(range(len(data)), (0, 2, 255))
    corrupt_files = [
        (f"{offset}-{byte}", data[:offset] + bytes([byte]) + data[offset + 1 :])
        for offset, byte in mutations
    ]
    files_df = make_df(spark, corrupt_files, "env_files")
    assert grid_files.catalog(files_df).select("file_name").distinct().count() == len(
        corrupt_files
    )
    assert grid_files.decode_grid_rows(files_df).toArrow().num_rows > 0


@pytest.mark.parametrize("order", [(0, 1, 2, 3), (2, 0, 3, 1)])
def test_extra_dimensions_become_coordinates_and_are_included_in_stats(
    spark, tmp_path, order
):
    dims = ("member", "depth", "lat", "lon")
    values = np.arange(60.0).reshape(2, 2, 3, 5)
    salinity = tuple(dims[axis] for axis in order), values.transpose(order), {}
    data = make_netcdf_file(
        {
            **SPATIAL_COORDS,
            "depth": (("depth",), np.array([0.0, 50.0]), {}),
            "salinity": salinity,
        }
    )
    files_df = make_df(spark, [("deep.nc", data)], "env_files")
    decoded_df = grid_files.decode_field_rows(files_df, slab_values=7)
    expected = [
        (float(m), 50.0 * d, float(LATS[y]), LONS[x], value)
        for (m, d, y, x), value in np.ndenumerate(values)
    ]
    assert_same_rows(
        decoded_df.select(
            "coordinates.member", "coordinates.depth", "lat", "lon", "cell_value"
        ),
        expected,
    )
    assert grid_files.decode_grid_rows(files_df).isEmpty()

    level_stats_df = grid.level_stats(decoded_df, "depth").select(
        "level", "value_cells", "min_value", "max_value", "mean_value"
    )
    assert_same_rows(
        level_stats_df,
        [
            (0.0, 30, 0.0, 44.0, 22.0),
            (50.0, 30, 15.0, 59.0, 37.0),
            (None, 60, 0.0, 59.0, 29.5),
        ],
    )
    files_df.write.parquet(str(tmp_path / "env_files.parquet"))
    overall_stats_df = environment.env_file_stats(spark, str(tmp_path))
    assert_same_rows(
        overall_stats_df, [("salinity", 60, 0, 0.0, 59.0, 29.5, values.std())]
    )


def test_every_decode_issue_is_reported_with_a_reason(spark):
    unsupported_vars = {
        "profile": (("lat",), LATS, {}),
        "flags": (("lat", "lon"), np.full((3, 5), b"x"), {}),
    }
    files = {
        "sound": make_packed_file(),
        "monthly": make_packed_file(units="months since 2023-01-01"),
        "no_clock": make_netcdf_file(
            {**SPATIAL_COORDS, **unsupported_vars, "oxygen": (AXES, PACKED_VALUES, {})}
        ),
        "bare": make_netcdf_file(SPATIAL_COORDS),
        "cut": make_packed_file()[:-4],
    }
    assert_same_rows(
        grid_files.find_decode_issues(make_df(spark, list(files.items()), "env_files")),
        [
            (
                "monthly",
                "oxygen",
                "undecodable_time",
                "unknown time units 'months since 2023-01-01'",
            ),
            (
                "no_clock",
                "oxygen",
                "undecodable_time",
                "there is no time coordinate with units",
            ),
            (
                "no_clock",
                "profile",
                "skipped",
                "it does not lie over the coordinates lat and lon",
            ),
            ("no_clock", "flags", "skipped", "it holds text"),
            ("bare", "", "no_variables", "the file holds nothing but coordinates"),
            ("cut", "", "unreadable", "the file ends before its data does"),
        ],
    )
