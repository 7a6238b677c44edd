"""Tests for patience alignment and for detecting license texts embedded in synthetic prose."""

from itertools import combinations, pairwise
from random import Random

from hypothesis import given, settings
from hypothesis import strategies as st

from brinelab.llm import patience, queries
from brinelab.llm.license_templates import TEMPLATES, LicenseTemplate
from brinelab.llm.licenses import scan_licenses
from tests.llm.support import corpus, edge_case_rows, generate_prose
from tests.support.compare import assert_same_rows, collect_rows, read_table_rows

WORDS = st.lists(st.sampled_from("abcdefg"), max_size=25)


@settings(deadline=None, database=None)
@given(st.permutations(range(8)))
def test_increasing_subsequence_has_maximum_length(values):
    subsequence = [
        value
        for _, value in patience.longest_increasing_subsequence(list(enumerate(values)))
    ]
    assert subsequence == sorted(subsequence) and tuple(subsequence) in combinations(
        values, len(subsequence)
    )
    assert not any(
        list(candidate) == sorted(candidate)
        for candidate in combinations(values, len(subsequence) + 1)
    )


@settings(deadline=None, database=None)
@given(WORDS, WORDS)
def test_alignment_pairs_equal_words_in_order(text, template):
    pairs = patience.align(text, template)
    assert all(
        text[text_index] == template[template_index]
        for text_index, template_index in pairs
    )
    assert all(a[0] < b[0] and a[1] < b[1] for a, b in pairwise(pairs))
    assert len(patience.align(text, text)) == len(text)


def test_aligns_repeated_words_between_anchors():
    assert patience.align("1a2X3a4Y5", "6aXa7Y8") == [(1, 1), (3, 2), (5, 3), (7, 5)]


def test_distinguishes_each_template_from_similar_licenses(spark):
    rng = Random(0)
    texts = [
        f"{generate_prose(rng, 40 + i)}\n{template.text}\n{generate_prose(rng, 30)}"
        for i, template in enumerate(TEMPLATES)
    ]
    result_df = scan_licenses(corpus(spark, texts)).selectExpr(
        "doc_id", "license", "coverage", "matches.start"
    )
    assert_same_rows(
        result_df,
        [(i, template.license, 1.0, [40 + i]) for i, template in enumerate(TEMPLATES)],
    )


def test_handles_edited_repeated_and_scrambled_licenses(spark):
    rng = Random(1)
    mit_words = TEMPLATES[0].text.split()
    edited_words = [
        "changed\n#" if position % 12 == 5 else word.upper()
        for position, word in enumerate(mit_words)
    ]
    texts = [
        " ".join(edited_words),
        " ".join(mit_words * 3),
        " ".join(rng.sample(mit_words, len(mit_words))),
        " ".join(mit_words[:40]),
        "Released under the BSD License. MIT is a school.",
        f"All rights reserved. {generate_prose(rng, 200_000)} {' '.join(mit_words)}",
    ]
    actual = sorted(
        collect_rows(
            scan_licenses(corpus(spark, texts)).select(
                "doc_id", "matches.license", "coverage"
            )
        )
    )
    assert [row[1] for row in actual] == [
        ["MIT"],
        ["MIT"] * 3,
        [],
        [],
        [],
        ["MIT", "LicenseRef-All-Rights-Reserved"],
    ]
    assert 0.88 < actual[0][2] < 0.95


def test_breaks_ties_by_license_name(spark):
    templates = [
        LicenseTemplate("B", "free for all"),
        LicenseTemplate("A", "free for all"),
        LicenseTemplate("C", ""),
    ]
    assert collect_rows(
        scan_licenses(corpus(spark, ["Free for all!"]), templates).select("license")
    ) == [("A",)]


def test_query_finds_license_notices_in_corpus(spark, corpus_dir):
    notices = {
        "MIT License": "MIT",
        "Apache License": "Apache-2.0",
        "Public License, version 3": "GPL-3.0",
        "CC BY-NC 4.0": "CC-BY-NC-4.0",
        "All rights reserved": "LicenseRef-All-Rights-Reserved",
    }
    texts = {
        doc_id: text.lower()
        for doc_id, text, *_ in read_table_rows(corpus_dir, "documents")
    }
    expected = {
        (doc_id, license_id)
        for doc_id in texts
        for notice, license_id in notices.items()
        if notice.lower() in texts[doc_id]
    }
    result_df = queries.license_findings(spark, corpus_dir).selectExpr(
        "doc_id", "explode(matches.license)"
    )
    assert set(collect_rows(result_df)) == expected and len(expected) > 10


def test_handles_edge_case_and_empty_tables(odd, empty):
    result_df = scan_licenses(odd).select("license", "coverage", "matches", "row")
    assert collect_rows(result_df) == [(None, 0.0, [], "theirs")] * len(
        edge_case_rows()
    )
    assert scan_licenses(empty).isEmpty()
