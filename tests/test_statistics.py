"""Test the statistics operators with worked examples and numerical edge cases."""

import math
from fractions import Fraction

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from brinelab.functions.numeric import detection_probability
from brinelab.operators import abundance, moments, statistics
from tests.support.builders import counts, make_df, samples
from tests.support.compare import assert_same_rows, collect_rows


def abundances(spark, profiles):
    return abundance.abundances(counts(spark, profiles))


def test_diversity_of_even_single_feature_and_empty_samples(spark):
    profiles = {
        "even": {"a": 5, "b": 5},
        "single": {"a": 7, "b": -7},
        "empty": {"a": 0},
    }
    actual = sorted(collect_rows(abundance.diversity(abundances(spark, profiles))))
    assert_same_rows(
        actual, [("even", math.log(2), 0.5, 2, 10), ("single", 0.0, 0.0, 1, 7)]
    )
    assert repr(actual[1][1:3]) == "(0.0, 0.0)"


def test_top_features_break_ties_by_id_and_normalise_by_top_n_total(spark):
    df = abundances(
        spark, {"flat": {f"f{k:02}": 4 for k in range(20)}, "steep": {"a": 1, "b": 31}}
    )
    flat_rows = [("flat", k + 1, f"f{k:02}", 4, 6.67) for k in range(15)]
    assert_same_rows(
        abundance.top_features(df),
        [*flat_rows, ("steep", 1, "b", 31, 96.88), ("steep", 2, "a", 1, 3.12)],
    )
    profile_df = abundance.top_feature_profile(df).where("sample_id = 'flat'")
    assert_same_rows(profile_df, [("flat", math.log(15), 14 / 15, 15, 60, 4, 4)])


def test_detection_probability_is_accurate_across_sequencing_depths(spark):
    totals = (1000, 1001, 1003, 1015, 1016, 1040, 5000, 10**6, 10**9, 10**15)
    cases = [
        (n, total)
        for total in totals
        for n in (1, 2, 15, 40, 999, total // 3, total - 1000, total)
        if n > 0
    ]
    actual = make_df(spark, cases, "n bigint, total bigint").select(
        detection_probability(F.col("n"), F.col("total"), 1000)
    )
    expected = [
        float(1 - Fraction(math.comb(total - n, 1000), math.comb(total, 1000)))
        for n, total in cases
    ]
    assert [probability for (probability,) in collect_rows(actual)] == pytest.approx(
        expected, rel=1e-11, abs=0
    )


def test_rarefy_is_deterministic_and_handles_any_sequencing_depth(spark):
    df = abundances(
        spark,
        {
            "exact": {"a": 999, "b": 1},
            "vast": {"a": 10**15, "b": 3 * 10**15},
            "thin": {"a": 999},
        },
    )
    rarefied = sorted(collect_rows(abundance.rarefy(df)))
    assert rarefied[:2] == [("exact", "a", 999, 999), ("exact", "b", 1, 1)]
    assert [row[3] for row in rarefied[2:]] == pytest.approx([250, 750], abs=70)
    assert_same_rows(abundance.rarefy(df.repartition(5, "asv_id")), rarefied)


def test_describe_interpolates_quartiles(spark):
    values = [(3.0, None, None), (1.0, None, 5.0), (4.0, None, None), (2.0, None, None)]
    df = make_df(spark, values, "a double, b double, c double")
    expected = [
        ("a", 4, 2.5, math.sqrt(5 / 3), 1.0, 1.75, 2.5, 3.25, 4.0),
        ("b", 0, *[None] * 7),
        ("c", 1, 5.0, None, *[5.0] * 5),
    ]
    assert_same_rows(statistics.describe(df), expected)


def test_histograms_put_max_in_last_bin_and_constant_column_in_one_bin(spark):
    df = make_df(spark, [(0.0, 7.0), (3.0, 7.0), (2.0, None)], "a double, b double")
    expected = [
        ("a", 1, 0.0, 1.0, 1),
        ("a", 2, 1.0, 2.0, 0),
        ("a", 3, 2.0, 3.0, 2),
        ("b", 1, 7.0, 7.0, 2),
    ]
    assert_same_rows(statistics.histograms(df, ["a", "b"], 3), expected)


def test_correlation_matrix_handles_large_offsets_missing_values_and_many_batches(
    spark, configure
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "37"})
    rng = np.random.default_rng(0)
    pdf = pd.DataFrame(
        rng.normal(size=(900, 4)) @ rng.normal(size=(4, 4)), columns=list("abcd")
    )
    pdf = (pdf + [0, 1e7, 0, 0]).mask(rng.random(pdf.shape) < 0.3)
    pdf["constant"] = 0.1
    pdf["constant_beside_a"] = np.where(pdf["a"].isna(), pdf["c"] * 1e12, 0.3)

    actual = moments.correlation_matrix(
        spark.createDataFrame(pdf).repartition(7), list(pdf)
    )
    expected = []
    for a in pdf:
        for b in pdf:
            x, y = pdf[[a, b]].dropna().to_numpy().T
            expected.append(
                (
                    a,
                    b,
                    len(x),
                    float(np.corrcoef(x, y)[0, 1]) if np.ptp(x) and np.ptp(y) else None,
                )
            )
    assert_same_rows(actual, expected, tolerance=1e-7)


def test_histograms_count_all_values_of_nondeterministic_input(spark):
    df = spark.range(2000).selectExpr(
        "double(java_method('java.lang.Math', 'random')) AS x"
    )
    assert (
        sum(row.samples for row in statistics.histograms(df, ["x"], bins=500).collect())
        == 2000
    )
