"""Tests for parsing numbers, counts and dates from text cells."""

from datetime import datetime
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from brinelab.functions.cells import (
    MISSING_MARKERS,
    as_count,
    as_number,
    as_time,
    unless_missing,
)
from brinelab.functions.text import trimmed
from tests.support import brute_force
from tests.support.awkward import EDGE_CASE_COUNTS, EDGE_CASE_DATES, EDGE_CASE_NUMBERS
from tests.support.builders import make_df

NUMBER_LIKE = st.text(
    "0123456789" * 3 + "+-..eEfdx:, \t\n\x00\x1f\x7f\u00a0\u3000", max_size=7
)
DATE_LIKE = st.from_regex(
    r" ?(16[67][789]|202[34]|226[12])[-/][01][0-3][-/][0-3][019]([ T][012][034]:[056]0:[056]0)?(Z|\+05:30)?\n?",
    fullmatch=True,
)
few_examples = settings(max_examples=8, deadline=None, derandomize=True, database=None)


def read(spark, parser, cells):
    return [
        row[0]
        for row in make_df(spark, [(cell,) for cell in cells], "cell string")
        .select(parser("cell"))
        .collect()
    ]


def expected_count(cell):
    truncated = (
        0
        if brute_force.number(cell) is None
        else int(Decimal(cell.strip(brute_force.WHITESPACE)))
    )
    return truncated if -(2**63) <= truncated < 2**63 else 0


@few_examples
@given(st.lists(NUMBER_LIKE, min_size=100, max_size=100))
def test_number_and_count_parsing_matches_python(spark, cells):
    cells = [
        *cells,
        *EDGE_CASE_NUMBERS,
        *EDGE_CASE_COUNTS,
        "9" * 400,
        str(2**63 - 1),
        f" {-(2**63)}.9",
        str(2**63),
        f"{2**63}.0",
    ]
    assert read(spark, as_number, cells) == [brute_force.number(cell) for cell in cells]
    assert read(spark, as_count, cells) == [expected_count(cell) for cell in cells]


@few_examples
@given(st.lists(DATE_LIKE, min_size=40, max_size=40))
def test_timestamp_parsing_matches_python(spark, cells):
    cells = [*cells, *EDGE_CASE_DATES, None, ""]
    assert read(spark, as_time, cells) == [brute_force.time(cell) for cell in cells]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parses_known_values_regardless_of_ansi_mode(spark, configure, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    assert read(spark, as_number, [".5", "1e2", " -3 ", "5f", "1,5", "1e999"]) == [
        0.5,
        100,
        -3,
        None,
        None,
        None,
    ]
    assert read(spark, as_count, ["3.9", "-3.9", "1e2", "-999"]) == [3, -3, 100, -999]
    assert read(spark, as_count, ["x", "", None, "1e30"]) == [0, 0, 0, 0]
    assert read(spark, as_time, ["2023/02/03T04:05:06+09:00", "2023-02-30"]) == [
        datetime(2023, 2, 3, 4, 5, 6),
        None,
    ]


def test_missing_markers_require_exact_match(spark):
    near_misses = ["-999.0", " NA", "Na", "none", " "]
    assert (
        read(spark, unless_missing, [*MISSING_MARKERS, *near_misses])
        == [None] * 21 + near_misses
    )


def test_trimming_removes_only_unicode_whitespace(spark):
    assert read(spark, trimmed, ["\u00a0\ta  b\u3000\n", "\u200ba\x1f", " \u2003"]) == [
        "a  b",
        "\u200ba\x1f",
        "",
    ]
