"""Tests for text statistics (against a reference implementation) and robust estimation with injected outliers."""

import re
from collections import Counter
from random import Random

import numpy as np
import pandas as pd
import pytest

from brinelab.llm import mcd, queries
from brinelab.llm.quality_rules import STATISTICS, evaluate_quality, text_statistics
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    corpus,
    edge_case_rows,
    generate_prose,
    split,
)
from tests.support.builders import make_df
from tests.support.compare import assert_same_rows, collect_rows, read_table_rows


def expected_statistics(text):
    text, words = text or "", split(text)
    lines = [line for line in text.split("\n") if split(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(5)
    }
    n_symbols, n_uppercase = (
        len(re.findall(pattern, text)) for pattern in ("[#*$%&|<>]", "[A-Z]")
    )
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(lines),
        n_uppercase,
    )


def base_failed(n_words, n_repeat_words):
    return n_words < 10 or 100 * n_repeat_words > 20 * n_words


def test_statistics_of_repetitive_texts(spark):
    rng = Random(0)
    texts = [
        "".join(rng.choices(["a ", "a ", "B\n", "#\r\n", "\n", " "], k=size))
        for size in range(120)
    ]
    result_df = text_statistics(corpus(spark, texts)).select("doc_id", *STATISTICS)
    assert_same_rows(
        result_df,
        [(doc_id, *expected_statistics(text)) for doc_id, text in enumerate(texts)],
    )


def test_query_matches_reference_counts_and_quality_labels(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    result_table = queries.quality_verdicts(spark, data_dir).toArrow()
    counts = [
        (doc_id, *expected_statistics(text)[:5])
        for doc_id, text, *_ in read_table_rows(data_dir, "documents")
    ]
    assert_same_rows(
        [row[:7] for row in collect_rows(result_table)],
        [(*row, base_failed(row[1], row[5])) for row in counts],
    )

    labelled_pdf = result_table.to_pandas().merge(
        pd.read_parquet(f"{data_dir}/labels.parquet")
    )
    pass_rates = labelled_pdf.groupby(["base_failed", "quality"])["kept"].mean()
    assert (
        pass_rates[False, 1] > 0.99
        and pass_rates[False, 0] < 0.05
        and not pass_rates[True].any()
    )


def test_estimates_are_robust_to_20_percent_outliers_per_group(spark):
    rng = np.random.default_rng(0)
    true_params = {
        1: ([0, 0], [[400, 320], [320, 400]]),
        2: ([500, -90], [[900, -300], [-300, 200]]),
    }
    rows = []
    for group, (centre, covariance) in true_params.items():
        outliers = rng.normal(centre, 3, (1000, 2)) + [60, -80]
        points = [*rng.multivariate_normal(centre, covariance, 4000), *outliers]
        rows += [(group, point.tolist()) for point in points]
    estimates_df = mcd.fit_robust_covariance(
        spark.createDataFrame(pd.DataFrame(rows, columns=["group", "x"])), 2
    )
    assert estimates_df.count() == 2
    for group, centre, precision in collect_rows(estimates_df):
        np.testing.assert_allclose(centre, true_params[group][0], atol=1.5)
        np.testing.assert_allclose(
            np.linalg.inv(np.reshape(precision, (2, 2))),
            true_params[group][1],
            rtol=0.15,
        )


@pytest.mark.parametrize(
    ("level", "degrees", "quantile"),
    [(0.5, 2, 1.386), (0.975, 1, 5.024), (0.999, 6, 22.458)],
)
def test_chi_square_quantiles(level, degrees, quantile):
    assert mcd.chi_square_quantile(level, degrees) == pytest.approx(quantile, abs=1e-3)


def test_detects_outliers_relative_to_peer_group(spark):
    rng = Random(1)

    def generate_markup():
        return generate_prose(rng, 150).replace(" ", "> <")

    rows = [(generate_prose(rng, 150), "en", "news") for _ in range(40)] + [
        (generate_markup(), "en", None) for _ in range(40)
    ]
    rows += [(generate_prose(rng, 150), None, f"blog{i}") for i in range(40)]
    rows += [
        (generate_markup(), "en", "news"),
        (generate_markup(), None, "forum"),
        (generate_markup(), "fr", "news"),
    ]
    result_pdf = evaluate_quality(
        make_df(
            spark, [(doc_id, *row) for doc_id, row in enumerate(rows)], DOCUMENTS_SCHEMA
        )
    ).toPandas()
    assert sorted(result_pdf.loc[~result_pdf["kept"], "doc_id"]) == [120, 121]
    assert list(result_pdf.loc[result_pdf["distance"].isna(), "doc_id"]) == [122]


def test_handles_edge_case_and_empty_tables(odd, empty):
    counts = [
        (doc_id, *expected_statistics(text)) for doc_id, text, *_ in edge_case_rows()
    ]
    expected = [(*row, None, not base_failed(row[1], row[5])) for row in counts]
    assert_same_rows(
        evaluate_quality(odd).select("doc_id", *STATISTICS, "distance", "kept"),
        expected,
    )
    assert evaluate_quality(empty).isEmpty()
