"""Tests for benchmark decontamination, checked against a brute-force n-gram search."""

import re
from hashlib import sha256
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from brinelab.llm import queries
from brinelab.llm.automaton import SuffixAutomaton
from brinelab.llm.decontamination import MatchLimits, decontaminate, find_contamination
from tests.llm.support import corpus, lower, edge_case_rows, generate_prose
from tests.support.builders import make_df
from tests.support.compare import assert_same_rows, collect_rows, read_table_rows

ITEMS_SCHEMA = "item_id bigint, text string"
SEQUENCES = st.lists(st.sampled_from("abc"), min_size=1, max_size=14)


def normalise_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))


def build_ngram_index(items):
    ngram_index = {}
    for item_id, words, size in items:
        for start in range(len(words) - size + 1 if words else 0):
            ngram_index.setdefault(tuple(words[start : start + size]), set()).add(
                item_id
            )
    return ngram_index


def search(words, ngram_index):
    matched_positions, item_ids = set(), set()
    for size in set(map(len, ngram_index)):
        for start in range(len(words) - size + 1):
            if matched_ids := ngram_index.get(tuple(words[start : start + size])):
                matched_positions.update(range(start, start + size))
                item_ids |= matched_ids
    return matched_positions, item_ids


def expected_findings(documents, items):
    ngram_index = build_ngram_index(
        [
            (item_id, normalise_words(text), min(10, len(normalise_words(text))))
            for item_id, text in items
        ]
    )
    for doc_id, text, *_ in documents:
        matched_positions, item_ids = search(normalise_words(text), ngram_index)
        yield doc_id, len(normalise_words(text)), len(matched_positions), sorted(
            map(str, item_ids - {None})
        )


@settings(max_examples=400, deadline=None, database=None)
@given(
    st.lists(st.tuples(SEQUENCES, st.integers(1, 6)), max_size=5),
    st.lists(st.sampled_from("abcd"), max_size=40),
)
def test_automaton_scan_matches_brute_force(items, text):
    items = [
        (item_id, words, min(size, len(words)))
        for item_id, (words, size) in enumerate(items)
    ]
    n_words, spans, item_ids = SuffixAutomaton(items).scan(text)
    expected_positions, expected_ids = search(text, build_ngram_index(items))
    assert [position for span in spans for position in range(*span)] == sorted(
        expected_positions
    )
    assert (n_words, item_ids) == (len(text), expected_ids)


def test_scans_long_item_of_one_repeated_word_in_linear_time():
    assert SuffixAutomaton([(1, "a" * 100_000, 10)]).scan("a" * 100_000) == (
        100_000,
        [(0, 100_000)],
        {1},
    )


@settings(max_examples=400, deadline=None, database=None)
@given(
    st.lists(st.tuples(SEQUENCES, st.integers(1, 6)), max_size=5),
    st.lists(st.sampled_from("abcd"), max_size=40),
)
def test_erase_removes_matching_ngrams_incrementally(items, text):
    items = [
        (item_id, words, min(size, len(words)))
        for item_id, (words, size) in enumerate(items)
    ]
    ngram_index = build_ngram_index(items)
    retained = []
    for position in range(len(text)):
        retained.append(position)
        match_starts = (
            start
            for start in range(len(retained))
            if tuple(text[i] for i in retained[start:]) in ngram_index
        )
        del retained[next(match_starts, len(retained)) :]
    erased = {
        position
        for span in SuffixAutomaton(items).erase(text)
        for position in range(*span)
    }
    assert sorted(set(range(len(text))) - erased) == retained


def test_query_matches_brute_force(spark, corpus_dir):
    findings = expected_findings(
        read_table_rows(corpus_dir, "documents"),
        read_table_rows(corpus_dir, "benchmark"),
    )
    expected = [
        (*row, len(ids), sha256(",".join(ids).encode()).hexdigest(), row[2] > 0)
        for *row, ids in findings
    ]
    assert 0 < sum(row[-1] for row in expected) < len(expected)
    assert_same_rows(
        queries.benchmark_contamination(spark, corpus_dir).drop("spans"), expected
    )


@pytest.mark.parametrize("automaton_words", [25, 1000])
def test_handles_edge_case_rows_and_items_with_one_or_more_automata(
    spark, odd, automaton_words
):
    rows = edge_case_rows()
    items = [(10, rows[7][1][:400]), (9, "ONE!"), (9, rows[11][1][-200:])]
    items += [(None, "İİ àb"), (None, "ÀB"), (3, None), (4, "?")]
    result_df = find_contamination(
        odd,
        make_df(spark, items, ITEMS_SCHEMA),
        MatchLimits(automaton_words=automaton_words),
    )
    assert_same_rows(
        result_df.select("doc_id", "n_words", "n_hit", "item_ids"),
        expected_findings(rows, items),
    )
    assert result_df.columns.count("n_words") == 1 and "row" in result_df.columns


def test_removes_only_contaminated_spans(spark):
    items_df = make_df(spark, [(1, "a b c d"), (2, "p q r")], ITEMS_SCHEMA)
    texts = [
        "Keep  this.\nA, b; C d! And this.",
        "a b c",
        "A b c d.",
        "x a b p q r c d y",
        None,
        "",
    ]
    documents_df = corpus(spark, texts).selectExpr("doc_id", "text", "99L AS n_chars")
    assert_same_rows(
        decontaminate(documents_df, items_df),
        [
            (0, "Keep  this.\nAnd this.", 21),
            (1, "a b c", 99),
            (3, "x y", 3),
            (4, None, 99),
            (5, "", 99),
        ],
    )


def test_removes_deeply_nested_matches_in_linear_time(spark):
    documents_df = corpus(spark, [f"x {'a ' * 200_000}{'b ' * 200_000}y"]).select(
        "doc_id", "text"
    )
    assert_same_rows(
        decontaminate(documents_df, make_df(spark, [(1, "a b")], ITEMS_SCHEMA)),
        [(0, "x y")],
    )


@pytest.mark.parametrize("automaton_words", [4, 1000])
def test_span_removal_leaves_no_new_matches_across_automata(spark, automaton_words):
    items_df = make_df(
        spark, [(1, "p q r"), (2, "a b c d"), (3, "k l m")], ITEMS_SCHEMA
    )
    documents_df = corpus(
        spark,
        ["x k a b p q r c d l m y", "a b k l m c d", "p k l m q r z", "a b", None],
    )
    cleaned_df = decontaminate(
        documents_df, items_df, MatchLimits(length=4, automaton_words=automaton_words)
    )
    assert_same_rows(
        cleaned_df.select("doc_id", "text"),
        [(0, "x y"), (2, "z"), (3, "a b"), (4, None)],
    )


def test_flags_match_below_min_length_if_coverage_threshold_is_met(spark):
    item_words = generate_prose(Random(1), 10).split()
    documents_df = corpus(spark, [" ".join(item_words[2:9]), " ".join(item_words[2:8])])
    result_df = find_contamination(
        documents_df,
        make_df(spark, [(1, " ".join(item_words))], ITEMS_SCHEMA),
        MatchLimits(13, coverage=0.7),
    )
    assert_same_rows(
        result_df.select("doc_id", "spans"), [(0, [{"start": 0, "end": 7}]), (1, [])]
    )


def test_handles_empty_tables(spark, odd, empty):
    assert_same_rows(
        decontaminate(odd, make_df(spark, [], ITEMS_SCHEMA)), collect_rows(odd)
    )
    assert find_contamination(empty, make_df(spark, [(1, "a")], ITEMS_SCHEMA)).isEmpty()
