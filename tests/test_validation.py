"""Test cleaning, validation rules, quality gates and summary metrics."""

import logging
from datetime import date

import pytest
from pyspark.sql import functions as F

from brinelab.operators import matrix, quality, unified
from brinelab.operators.cleaning import MissingColumn, clean_samples, normalise_header
from brinelab.operators.validation import ROW_RULES, Rule, validate
from tests.support.builders import make_df, image_files, register, samples
from tests.support.compare import assert_same_rows, collect_rows

PANEL_SCHEMA = "row_no bigint, sample_id string, ASV1 string, ASV2 string"


def collect_validation_results(validated_df):
    return collect_rows(
        validated_df.orderBy("row_no").select("invalid_reasons", "is_valid")
    )


@pytest.mark.parametrize(
    ("header", "expected"),
    [
        ([" Sample_ID ", "Notes "], ["sample_id", "Notes"]),
        (["SPECIES", "species", " species"], ["SPECIES_1", "species", "species_3"]),
        (["SPECIES", "Species"], ["SPECIES_1", "species"]),
        (["", "a", "A"], ["_1", "a", "A_3"]),
    ],
)
def test_headers_are_normalised(header, expected):
    assert normalise_header(header) == expected


def test_error_reports_first_missing_column(spark):
    with pytest.raises(MissingColumn, match="longitude"):
        clean_samples(register(spark, {}).drop("species", "longitude"))


def test_extra_columns_with_any_name_pass_through(spark):
    raw_df = (
        register(spark, {})
        .withColumn("temp. `C`", F.lit("NA"))
        .withColumn("latitude", F.lit(1.5))
    )
    row = validate(clean_samples(raw_df)).first()
    assert (row["temp. `C`"], row.latitude, row.is_valid) == (None, 1.5, True)


def test_validation_rules_at_boundary_values(spark):
    cases = [
        ({"depth_m": "-999"}, ""),
        ({"depth_m": "abc"}, ""),
        ({"depth_m": "0", "latitude": "90", "longitude": "-180"}, ""),
        ({"depth_m": "-999.0"}, "invalid_depth"),
        ({"latitude": "90.0001"}, "invalid_latitude"),
        ({"latitude": "", "longitude": "5f"}, "invalid_latitude;invalid_longitude"),
        ({"collection_date": "2023-02-30"}, "invalid_collection_date"),
        ({"sample_id": "\t\u00a0"}, "missing_sample_id"),
    ]
    validated_df = validate(samples(spark, *[overrides for overrides, _ in cases]))
    assert collect_validation_results(validated_df) == [
        (reasons, not reasons) for _, reasons in cases
    ]


def test_warnings_do_not_quarantine_and_null_ids_count_as_duplicates(spark):
    samples_df = samples(
        spark,
        {"sample_id": "A", "image_ref": "x/a.png"},
        {"sample_id": "A", "image_ref": "x\\a.png", "latitude": "91"},
        {"sample_id": None},
        {"sample_id": "NA", "image_ref": "a.png"},
    )
    assert collect_validation_results(
        validate(samples_df, image_files(spark, {"a.png": b""}))
    ) == [
        ("duplicate_sample_id", True),
        ("invalid_latitude;image_not_found;duplicate_sample_id", False),
        ("missing_sample_id;image_missing;duplicate_sample_id", False),
        ("missing_sample_id;duplicate_sample_id", False),
    ]


def test_validate_accepts_custom_rules(spark):
    rules = [
        *ROW_RULES,
        Rule("too_deep", "depth_m < 11000"),
        Rule("no_notes", "notes IS NOT NULL", severe=False),
    ]
    validated_df = validate(
        samples(spark, {"depth_m": "12000", "notes": "x"}, {}), rules=rules
    )
    assert collect_validation_results(validated_df) == [
        ("too_deep", False),
        ("no_notes", True),
    ]


def test_quality_gate_warns_below_threshold_and_fails_only_when_enforced(caplog):
    with caplog.at_level(logging.WARNING):
        assert quality.Gate(enforced=True).decide(0.95) == (True, 0)
        assert not caplog.records
        assert quality.Gate().decide(0.9496) == (False, 0)
        assert quality.Gate(enforced=True).decide(0.9496) == (False, 2)
    assert len(caplog.records) == 2


@pytest.mark.parametrize(
    ("first_row", "mode", "is_data"),
    [
        (("S0", "1.5", "2"), "auto", True),
        (("S0", "", "2"), "auto", False),
        (("S0", "-1", "2"), "auto", False),
        (("S0", "", "2"), "label", True),
        (("taxonomy", "1", "2"), "label", False),
        (("taxonomy", "Alpha", "2"), "none", True),
    ],
)
def test_drop_taxonomy_row_considers_only_first_row(spark, first_row, mode, is_data):
    df = make_df(spark, [(7, "taxonomy", "x", "3"), (5, *first_row)], PANEL_SCHEMA)
    assert sorted(
        row.row_no for row in matrix.drop_taxonomy_row(df, mode).collect()
    ) == ([5, 7] if is_data else [7])


def test_conflicting_matrix_column_names_are_rejected(spark):
    with pytest.raises(ValueError, match="notes"):
        unified.with_counts(
            samples(spark, {}),
            make_df(spark, [], "row_no bigint, sample_id string, Notes string"),
        )


def test_summary_accepts_stored_table_with_string_columns(spark):
    stored_df = make_df(
        spark,
        [
            ("2023-01-02", "1.5", "70", "10", "A", "0"),
            ("2023-03-04", "80", "junk", "30", None, None),
        ],
        "collection_date string, latitude string, longitude string, depth_m string, species string, ASV001 string",
    )
    dates = date(2023, 1, 2), date(2023, 3, 4)
    expected = (
        2,
        0,
        1,
        1,
        0.0,
        50.0,
        50.0,
        1,
        *dates,
        10.0,
        30.0,
        20.0,
        1.5,
        1.5,
        70.0,
        70.0,
    )
    assert_same_rows(quality.summary(stored_df), [expected])
