"""End-to-end query tests on small synthetic inputs, with hand-calculated results instead of a reference implementation."""

import math
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest

from brinelab.plans import all_queries
from tests.support.builders import (
    DEFAULT_DELIVERED_AT,
    make_arrow_table,
    make_register_rows,
)
from tests.support.compare import assert_same_rows

JAN, FEB, MAY, JUNE = (datetime(2023, month, 1) for month in (1, 2, 5, 6))
MATRIX_SCHEMA = "row_no bigint, sample_id string, asv001 string"
LN2 = math.log(2)


@pytest.fixture
def answer(spark, tmp_path):
    """Return a function that runs a query on the given tables; each item in ``sample_overrides`` modifies a valid row."""

    def run_query(query_name, sample_overrides=(), **tables):
        for name, rows in {
            "samples_raw": make_register_rows(*sample_overrides),
            **tables,
        }.items():
            pq.write_table(
                make_arrow_table(rows, MATRIX_SCHEMA if name == "asv_matrix" else name),
                tmp_path / f"{name}.parquet",
            )
        return all_queries()[query_name](spark, str(tmp_path))

    return run_query


def reads(run="r", **reads_by_sample):
    """Build ``asv_counts`` rows, treating each character in a sample's string as one read of that feature ID."""
    return [
        (sample_id, feature_id, 1, run, DEFAULT_DELIVERED_AT)
        for sample_id, feature_ids in reads_by_sample.items()
        for feature_id in feature_ids
    ]


def sample_at_longitude(longitude, **overrides):
    return {"latitude": "0", "longitude": str(longitude), **overrides}


def test_position_is_on_land_only_when_all_cell_values_are_missing(answer):
    grid = [
        ("bottom_depth", None, 0.0, float(lon), depth)
        for lon, depth in enumerate([100.0, None, math.nan])
    ]
    grid += [
        ("salinity", JAN, 0.0, 1.0, 35.0),
        ("salinity", JAN, 0.0, 2.0, None),
        ("salinity", JAN, 0.0, 3.0, 35.0),
    ]
    samples = [
        sample_at_longitude(0, depth_m="109"),
        sample_at_longitude(0, depth_m="111"),
        sample_at_longitude(1),
        sample_at_longitude(2),
        sample_at_longitude(3),
        sample_at_longitude(4),
    ]
    expected_statuses = [
        "plausible",
        "below_sea_floor",
        "unknown_bottom",
        "on_land",
        "unknown_bottom",
        "outside_grid",
    ]
    result_df = answer("sample_position_checks", samples, env_grid=grid)
    assert_same_rows(
        result_df.select("row_no", "position_status"), enumerate(expected_statuses, 1)
    )


def test_resequencing_drift(answer):
    counts = reads("1", A="ab", B="a") + reads("2", A="ab") + reads("3", A="cccc")
    result_df = answer("resequencing_drift", asv_counts=counts)
    assert_same_rows(
        result_df,
        [("A", "1", 3, 2, 2 / 3), ("A", "2", 3, 2, 2 / 3), ("A", "3", 3, 4, 1.0)],
    )


def test_sample_gets_latest_cell_temperature_as_of_collection_date(answer):
    readings = [
        (JAN, 0.0, 5.0),
        (FEB, 0.0, 10.0),
        (FEB, 0.1, 20.0),
        (MAY, 0.0, math.nan),
        (JUNE, 0.0, 30.0),
    ]
    grid = [
        ("temperature", timestamp, 0.0, lon, value)
        for timestamp, lon, value in readings
    ]
    samples = [
        sample_at_longitude(0),
        sample_at_longitude(0, collection_date="2023-06-01"),
        sample_at_longitude(0, collection_date="2022-12-31"),
        sample_at_longitude(0.125),
    ]
    assert_same_rows(
        answer(
            "sample_env_temperature",
            samples,
            env_grid=[*grid, ("bottom_depth", None, 0.0, 0.0, 80.0)],
        ),
        [
            (1, "S1", FEB, 15.0, 80.0),
            (2, "S2", JUNE, 30.0, 80.0),
            (3, "S3", None, None, 80.0),
            (4, "S4", *[None] * 3),
        ],
    )


def test_diversity_env_correlation(answer):
    grid = [("t", MAY, 0.0, float(lon), 10.0 - lon) for lon in range(3)] + [
        ("t", JUNE, 0.0, 0.0, 99.0)
    ]
    grid += [("bottom", None, 0.0, 0.0, 7.0), ("winter", JAN, 0.0, 0.0, 1.0)]
    counts = reads(S1="a", S2="ab", S3="abcd")
    assert_same_rows(
        answer(
            "diversity_env_correlation",
            [sample_at_longitude(0), sample_at_longitude(1), sample_at_longitude(2)],
            env_grid=grid,
            asv_counts=counts,
        ),
        [
            ("t", 3, 9.0, -1.0, -math.sqrt(27 / 28)),
            ("bottom", 1, 7.0, None, None),
            ("winter", 0, None, None, None),
        ],
    )


def test_lineage_traversal_stops_at_cycle(answer):
    taxa = [
        (1, "K", "kingdom", 2),
        (2, "G", "genus", 1),
        (3, "G a", "species", 2),
        (4, "G b", "species", 99),
    ]
    checklist = [
        (key, name, None, rank, parent_key)
        for key, name, rank, parent_key in [*taxa, (5, "g A", "species", 4)]
    ]
    samples = [
        {"species": name} for name in ("G a", " g A", "G", "G b", "unknown", None)
    ]
    assert_same_rows(
        answer("taxon_lineage_counts", samples, name_backbone=checklist).drop(
            "taxon_rank"
        ),
        [
            (1, "K", 0, 3, 2),
            (2, "G", 1, 3, 2),
            (3, "G a", 2, 2, 1),
            (4, "G b", 1, 1, 1),
        ],
    )


def test_cube_distinguishes_null_values_from_rolled_up_dimensions(answer):
    samples = [
        {"depth_m": "199"},
        {"sample_id": "S1", "depth_m": "101"},
        {"species": None, "depth_m": None},
    ]
    cube_df = answer("dashboard_cube", samples, asv_counts=reads(S1="ab", S3="a"))
    assert cube_df.count() == 14
    assert_same_rows(
        cube_df.filter("rolled_up IN (0, 7)"),
        [
            (0, "Aus bus", "2023-05", 100.0, 2, 1, 150.0, LN2),
            (0, None, "2023-05", None, 1, 1, None, 0.0),
            (7, None, None, None, 3, 2, 150.0, 2 * LN2 / 3),
        ],
    )


def test_feature_accumulation(answer):
    samples = [
        {},
        {},
        {"collection_date": "2023-08-09"},
        {"species": "other"},
        {"collection_date": "2023-09-01"},
    ]
    assert_same_rows(
        answer(
            "feature_accumulation",
            samples,
            asv_counts=reads(S1="ab", S2="bc", S3="cd", S4="a"),
        ),
        [
            ("Aus bus", "2023-05", 2, 3, 3, 3),
            ("Aus bus", "2023-08", 1, 2, 1, 4),
            ("other", "2023-05", 1, 1, 1, 1),
        ],
    )


def test_indicator_features(answer):
    counts = reads(S1="abcd", S2="ab", S3="ab", S4="ab", S5="a", S6="a", S7="ae")
    result_df = answer(
        "species_indicator_features",
        [{}] * 5 + [{"species": "rare"}] * 2,
        asv_counts=counts,
    )
    expected_ranking = [
        (1, "b", 4, 5, 4, 0.8),
        (2, "a", 5, 5, 7, 5 / 7),
        (3, "c", 1, 5, 1, 0.2),
        (4, "d", 1, 5, 1, 0.2),
    ]
    assert_same_rows(result_df, [("Aus bus", *row) for row in expected_ranking])


def test_feature_prevalence(answer):
    counts = [
        *reads(A="aaab", B="aaa", C="bb", D="a"),
        ("E", "a", 0, "r", DEFAULT_DELIVERED_AT),
        (None, "a", 9, "r", DEFAULT_DELIVERED_AT),
    ]
    result_df = answer("feature_prevalence", asv_counts=counts)
    assert_same_rows(
        result_df, [("a", 3, 0.75, 7, 2.75 / 4, "A"), ("b", 2, 0.5, 3, 1.25 / 4, "C")]
    )


def test_feature_correlations_count_absent_features_as_zero(answer):
    counts = reads(**dict.fromkeys("ABCDE", "abkk"), **dict.fromkeys("FGHI", "cdkk"))
    assert_same_rows(
        answer("feature_correlations", asv_counts=counts), [("a", "b", 5, 1.0)]
    )


def test_taxon_abundance(answer):
    taxa = [
        ("a", "Alpha"),
        ("b", "Alpha"),
        ("c", "alpha"),
        ("d", None),
        ("e", "unassigned"),
    ]
    result_df = answer(
        "taxon_abundance", asv_counts=reads(A="aaabbcdeff"), asv_taxonomy=taxa
    )
    assert_same_rows(
        result_df,
        [
            ("A", "Alpha", 2, 5, 0.5),
            ("A", "alpha", 1, 1, 0.1),
            ("A", "unassigned", 3, 4, 0.4),
        ],
    )


def test_density_tiles_round_down(answer):
    samples = [
        sample_at_longitude(-0.1, species="b", depth_m="10"),
        sample_at_longitude(-0.2, species="a", depth_m="20"),
    ]
    samples.append(sample_at_longitude(-1.5, species=None, depth_m=None))
    coarse_tiles = [
        (1, 0, -1, 3, 2, "a", 15.0),
        (2, 0, -1, 2, 2, "a", 15.0),
        (2, 0, -2, 1, 0, None, None),
    ]
    fine_tiles = [
        (3, 0, -1, 1, 1, "b", 10.0),
        (3, 0, -2, 1, 1, "a", 20.0),
        (3, 0, -12, 1, 0, None, None),
    ]
    assert_same_rows(answer("map_density_tiles", samples), coarse_tiles + fine_tiles)


def test_map_points_are_limited_to_first_valid_rows(answer):
    points_df = answer(
        "map_points",
        [sample_at_longitude(999), *[sample_at_longitude(5)] * 2005],
        asv_counts=[*reads(S2="aab"), ("S2", "c", 0, "r", DEFAULT_DELIVERED_AT)],
    )
    expected = [
        (
            row_no,
            0.0,
            5.0,
            f"S{row_no}",
            "Aus bus",
            30.0,
            "2023-05-01",
            2 * (row_no == 2),
        )
        for row_no in range(2, 2002)
    ]
    assert_same_rows(points_df, expected)


def test_first_time_slice_is_selected_per_variable(answer):
    readings = [("a", FEB, 1.0), ("a", JAN, math.inf), ("a", None, 2.0)]
    readings += [("b", MAY, 3.0), ("b", JUNE, 4.0), ("c", None, 5.0)]
    result_df = answer(
        "grid_first_slice",
        env_grid=[
            (variable, timestamp, 1.0, 2.0, value)
            for variable, timestamp, value in readings
        ],
    )
    assert_same_rows(
        result_df,
        [
            ("a", 1.0, 2.0, JAN, None),
            ("b", 1.0, 2.0, MAY, 3.0),
            ("c", 1.0, 2.0, None, 5.0),
        ],
    )


def test_anomalies_use_calendar_month_mean_across_years(answer):
    readings = [
        (JAN, 10.0),
        (JAN.replace(year=2024), 16.0),
        (JAN.replace(year=2022), None),
        (FEB, 50.0),
        (None, 1.0),
    ]
    result_df = answer(
        "grid_anomalies",
        env_grid=[("t", timestamp, 0.0, 0.0, value) for timestamp, value in readings],
    )
    expected = [(10.0, 13.0, -3.0), (16.0, 13.0, 3.0), (50.0, 50.0, 0.0)]
    assert_same_rows(result_df.select("cell_value", "usual_value", "anomaly"), expected)


def test_coarse_means_are_weighted_by_area(answer):
    readings = [
        (JAN, 60.0, 0.0),
        (FEB, 60.5, 10.0),
        (FEB, 60.0, math.nan),
        (MAY, 60.0, None),
        (None, 60.0, 1.0),
    ]
    result_df = answer(
        "grid_coarsen",
        env_grid=[
            ("t", timestamp, lat, -0.5, value) for timestamp, lat, value in readings
        ],
    )
    q1_start = date(2023, 1, 1)
    q2_start = date(2023, 4, 1)
    expected = [
        ("t", q1_start, 60, -1, 2, 1, 4.96183, 0.0, 10.0),
        ("t", q2_start, 60, -1, 0, 1, None, None, None),
    ]
    assert_same_rows(result_df, expected, 1e-5)


def test_matrix_taxonomy_audit(answer):
    file_contents = [
        "sample_id\ta\tb\tc\ntaxonomy\tAlpha\tBeta\t7",
        "sample_id\ta\ta\nphylum\tAlpha\talpha",
    ]
    files = [
        (str(i), DEFAULT_DELIVERED_AT, content)
        for i, content in enumerate([*file_contents, "id\tb\ntaxonomy\tX"])
    ]
    assert_same_rows(
        answer(
            "matrix_taxonomy_audit", matrix_files=files, asv_taxonomy=[("a", "Alpha")]
        ),
        [
            ("a", "Alpha", 2, True, "Alpha", True),
            ("a", "alpha", 1, True, "Alpha", False),
            ("b", "Beta", 1, False, None, False),
        ],
    )


def test_duplicate_sample_ids_distinguishes_repeats_from_conflicts(answer):
    samples = [
        {},
        {"sample_id": "S1", "depth_m": "30.0", "notes": "again"},
        {"sample_id": "S1 "},
    ]
    samples += [{"sample_id": None}, {"sample_id": "NA", "species": None}]
    assert_same_rows(
        answer("duplicate_sample_ids", samples),
        [("S1", 2, 2, 1, 1, 2), (None, 2, 0, 2, 4, 5)],
    )


def test_image_reference_audit(answer):
    samples = [
        {"image_ref": image_ref} for image_ref in ("x/a", "b", "y/b", "x\\c")
    ] + [{"sample_id": "S1", "image_ref": "a"}]
    files = [
        ("a", DEFAULT_DELIVERED_AT, b"12"),
        ("b", DEFAULT_DELIVERED_AT, b""),
        ("c", DEFAULT_DELIVERED_AT, b"1"),
    ]
    assert_same_rows(
        answer(
            "image_reference_audit",
            [*samples, sample_at_longitude(999, image_ref="c")],
            image_files=files,
        ),
        [
            ("a", "linked", 2, 1, 2),
            ("b", "shared", 2, 2, 0),
            ("c", "unused", 0, 0, 1),
            ("x\\c", "not_found", 1, 1, None),
        ],
    )


def test_sample_id_overlap(answer):
    matrix = [
        (1, "S3", "Alpha"),
        (2, "S1", "0"),
        (3, "S1", "1"),
        (4, "s2", "1"),
        (5, None, "1"),
    ]
    counts = reads(S1="a", S2="a", S4="a")
    result_df = answer(
        "sample_id_overlap",
        [{}, {}, {}, sample_at_longitude(999)],
        asv_matrix=matrix,
        asv_counts=counts,
    )
    assert_same_rows(result_df, [("asv_matrix", 1, 2, 1), ("asv_counts", 2, 1, 1)])


def test_filter_facets(answer):
    samples = [
        sample_at_longitude(-3.5, species="b", depth_m="0.9"),
        {"depth_m": "99.9", "collection_date": "2023-07-04 23:00:00"},
    ]
    expected = (
        ["Aus bus", "b"],
        0.0,
        99.0,
        date(2023, 5, 1),
        date(2023, 7, 4),
        -10.5,
        0.0,
        -3.5,
        70.25,
    )
    assert_same_rows(
        answer("filter_facets", [*samples, sample_at_longitude(999)]), [expected]
    )


def test_blank_subtraction_applies_only_within_same_run(answer):
    counts = reads(
        "1", A="aaab", B="a", **{"BLANK-1": "aa", "BLANK-2": "a", "blank-3": "b"}
    )
    counts += reads("2", A="a") + reads(None, A="b", **{"BLANK-4": "b"})
    expected = [
        ("A", "a", 4, 2, 2),
        ("A", "b", 2, 0, 2),
        ("B", "a", 1, 1, 0),
        ("blank-3", "b", 1, 0, 1),
    ]
    assert_same_rows(answer("subtract_run_blanks", asv_counts=counts), expected)


def test_differential_abundance(answer):
    # Relative abundances, deep vs. shallow: a is 3/8, 2/8 vs. 1/8, 0; b is 0, 0 vs. 1/8, 1/8; c is 1/8, 2/8 vs. 2/8, 3/8.
    counts = reads(S1="aaackkkk", S2="aacckkkk", S3="abcckkkk", S4="bccckkkk", S5="z")
    samples = [{"depth_m": depth} for depth in ("200", "900", "199", "0", None)]
    expected = [
        ("a", 2, 1, 1.0, 2 / math.sqrt(5 / 3), 0.121335, 0.242671),
        ("b", 0, 2, 0.0, -math.sqrt(3), 0.083265, 0.242671),
        ("c", 2, 2, 0.125, -math.sqrt(1.5), 0.220671, 0.294228),
        ("k", 2, 2, 0.5, 0.0, 1.0, 1.0),
    ]
    assert_same_rows(
        answer("differential_abundance", samples, asv_counts=counts), expected, 1e-5
    )


def test_differential_abundance_is_empty_without_deep_samples(answer):
    assert answer(
        "differential_abundance", [{}, {}], asv_counts=reads(S1="a", S2="b")
    ).isEmpty()
