"""Tests for source mixing targets (against a reference implementation) and balanced sampling invariants."""

from collections import Counter
from itertools import cycle

import numpy as np
import pandas as pd
import pytest

from brinelab.llm import cube, mixing, queries
from tests.llm.support import DOCUMENTS_SCHEMA, edge_case_rows, split
from tests.support.builders import make_df
from tests.support.compare import assert_same_rows, collect_rows, read_table_rows

WEIGHTS_SCHEMA = "source string, weight double"


def expected_targets(documents):
    sizes = Counter()
    for _, text, _, source, *_ in documents:
        sizes[source] += len(split(text))
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)), cycle([5, 2, 1])
        )
    )
    capped = {}
    while True:
        remaining_budget, remaining_weight = 1.5 * sizes.total() - sum(
            capped.values()
        ), sum(weights[name] for name in sizes.keys() - capped)
        targets = {
            name: remaining_budget * weights[name] / remaining_weight
            for name in sizes.keys() - capped
        }
        if not (
            newly_capped := {
                name: 2.0 * sizes[name]
                for name in targets
                if targets[name] > 2 * sizes[name]
            }
        ):
            return [
                (row[0], len(split(row[1])), sizes[row[3]], (targets | capped)[row[3]])
                for row in documents
            ]
        capped |= newly_capped


def test_flight_phase_preserves_totals_and_inclusion_probabilities():
    rng = np.random.default_rng(0)
    probabilities = rng.uniform(0.1, 0.9, 10)
    balancing_vars = np.column_stack([rng.lognormal(5, 1, 10), np.ones(10)])
    outcomes = np.array(
        [cube.flight(probabilities, balancing_vars, rng) for _ in range(1500)]
    )
    np.testing.assert_allclose(
        outcomes @ balancing_vars,
        np.tile(probabilities @ balancing_vars, (1500, 1)),
        rtol=1e-6,
    )
    assert ((outcomes > 0) & (outcomes < 1)).sum(axis=1).max() <= 2
    np.testing.assert_allclose(outcomes.mean(axis=0), probabilities, atol=0.05)


def test_landing_phase_handles_identical_and_zero_size_units():
    rng = np.random.default_rng(0)
    for size in (7.0, 0.0):
        balancing_vars = np.tile([size, 1.0], (10, 1))
        assert (
            cube.run_landing_phase(
                cube.flight(np.full(10, 0.32), balancing_vars, rng), balancing_vars, rng
            ).sum()
            == 3
        )


def test_balances_large_stratum_over_multiple_levels_regardless_of_partitioning(spark):
    sizes = np.random.default_rng(1).integers(1, 1000, 3000)
    units_pdf = pd.DataFrame(
        {
            "stratum": np.arange(3000) // 2900,
            "unit": range(3000),
            "probability": 0.37,
            "size": sizes,
        }
    )
    units_df = spark.createDataFrame(units_pdf).selectExpr(
        "*", "array(double(size), 1D) AS amounts"
    )
    sampled_rows = collect_rows(cube.draw_balanced_sample(units_df, block_size=32))
    assert_same_rows(
        cube.draw_balanced_sample(units_df.repartition(3, "size"), block_size=32),
        sampled_rows,
    )

    sample_pdf = units_pdf.iloc[[unit for _, unit in sampled_rows]]
    population_totals, sample_totals = (
        pdf.groupby("stratum")["size"].agg(["sum", "count"])
        for pdf in (units_pdf, sample_pdf)
    )
    assert ((sample_totals - 0.37 * population_totals).abs() <= [500, 2]).all(axis=None)


def test_query_meets_every_source_target(spark, corpus_dir):
    plan = queries.source_mix(spark, corpus_dir).toArrow()
    assert_same_rows(
        [row[:4] for row in collect_rows(plan)],
        expected_targets(read_table_rows(corpus_dir, "documents")),
    )
    plan = plan.to_pandas()
    assert (plan["taken"] == plan["copies"] * plan["size"]).all() and set(
        plan["copies"]
    ) == {0, 1, 2}
    for _, source_pdf in plan.groupby("source"):
        assert source_pdf["taken"].sum() == pytest.approx(
            source_pdf["target"].iloc[0], rel=0.03
        )


def test_mixed_output_matches_plan_for_edge_case_rows(odd):
    weights_df = mixing.assign_cyclic_weights(odd, (5, 2, 1))
    plan_rows = collect_rows(
        mixing.plan_mix(odd, weights_df).select(
            "doc_id", "size", "source_size", "target", "copies"
        )
    )
    assert_same_rows([row[:4] for row in plan_rows], expected_targets(edge_case_rows()))
    mixed_df = mixing.mix_documents(odd, weights_df)
    assert mixed_df.columns == odd.columns
    actual = [(doc_id, len(split(text))) for doc_id, text, *_ in collect_rows(mixed_df)]
    assert_same_rows(actual, [row[:2] for row in plan_rows for _ in range(row[4])])


def test_unweighted_sources_get_zero_target_and_others_are_capped(spark):
    documents_df = make_df(
        spark,
        [(doc_id, "a b c", "en", source) for doc_id, source in enumerate("aabc")],
        DOCUMENTS_SCHEMA,
    )
    plan_df = mixing.plan_mix(
        documents_df,
        make_df(spark, [("a", 1.0), ("b", None), ("z", 9.0)], WEIGHTS_SCHEMA),
    )
    assert_same_rows(
        plan_df.select("source", "target", "taken"),
        [("a", 12.0, 6)] * 2 + [("b", 0.0, 0), ("c", 0.0, 0)],
    )


def test_handles_empty_table(empty):
    assert mixing.plan_mix(empty, mixing.assign_cyclic_weights(empty, (1,))).isEmpty()
