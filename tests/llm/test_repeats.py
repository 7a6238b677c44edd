"""Tests for repeated passage removal, checked against a brute-force n-gram index."""

from random import Random

import pytest

from brinelab.llm import queries
from brinelab.llm.repeats import remove_repeated_passages
from tests.llm.support import corpus, edge_case_rows, generate_prose, split
from tests.support.compare import assert_same_rows, collect_rows, read_table_rows


def brute_force_remove_repeats(documents, length):
    doc_keys = sorted(
        {
            (doc_id is not None, doc_id or 0, text or "")
            for doc_id, text, *_ in documents
        }
    )
    ngram_index = {}
    for doc_key in doc_keys:
        words = split(doc_key[2])
        for start in range(len(words) - length + 1):
            ngram_index.setdefault(" ".join(words[start : start + length]), []).append(
                (doc_key, start)
            )
    repeated, removed = ({doc_key: set() for doc_key in doc_keys} for _ in range(2))
    for occurrences in ngram_index.values():
        for rank, (doc_key, start) in enumerate(
            occurrences if len(occurrences) > 1 else ()
        ):
            repeated[doc_key].update(range(start, start + length))
            removed[doc_key].update(range(start, start + length) if rank else ())
    for doc_id, text, *_ in documents:
        doc_key, words = (doc_id is not None, doc_id or 0, text or ""), split(text)
        remaining_words = [
            word
            for position, word in enumerate(words)
            if position not in removed[doc_key]
        ]
        yield doc_id, len(words), len(repeated[doc_key]), len(
            removed[doc_key]
        ), remaining_words


def tokenize_result_rows(result_df):
    return [
        (*row[:-1], split(row[-1]))
        for row in collect_rows(result_df.drop("removed_spans", "has_repeats"))
    ]


@pytest.mark.parametrize(
    ("length", "block_size"), [(1, 50), (7, 3), (12, 1000), (12, 2)]
)
def test_overlapping_repeats_match_brute_force(spark, configure, length, block_size):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "37"})
    rng = Random(length)
    alphabet = "ab" if length > 7 else "abc"
    texts = [
        " ".join(rng.choices(alphabet, k=rng.randrange(60))) for _ in range(50)
    ] + ["a " * 40, "a b " * 20]
    result_df = remove_repeated_passages(corpus(spark, texts), length, block_size)
    assert_same_rows(
        tokenize_result_rows(result_df),
        brute_force_remove_repeats(list(enumerate(texts)), length),
    )


def test_keeps_only_first_occurrence_of_heavily_duplicated_passage(spark):
    rng = Random(0)
    passage = generate_prose(rng, 50)
    short_passage = generate_prose(rng, 49)
    texts = [f"own{i} {passage}\n\nmid{i} {short_passage} end{i}" for i in range(300)]
    result_df = remove_repeated_passages(corpus(spark, texts), block_size=16).select(
        "doc_id", "n_repeated", "clean_text"
    )
    assert_same_rows(
        result_df,
        [
            (i, 50, f"own{i} mid{i} {short_passage} end{i}" if i else texts[0])
            for i in range(300)
        ],
    )


def test_query_matches_brute_force(spark, corpus_dir):
    expected = list(
        brute_force_remove_repeats(read_table_rows(corpus_dir, "documents"), 50)
    )
    assert any(0 < row[3] < row[1] for row in expected)
    assert_same_rows(
        tokenize_result_rows(queries.repeated_passages(spark, corpus_dir)), expected
    )


def test_handles_edge_case_and_empty_tables(odd, empty):
    assert_same_rows(
        tokenize_result_rows(remove_repeated_passages(odd)),
        brute_force_remove_repeats(edge_case_rows(), 50),
    )
    assert remove_repeated_passages(empty).isEmpty()
