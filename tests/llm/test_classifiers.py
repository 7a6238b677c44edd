"""Held-out accuracy and edge case tests for the quality and toxicity classifiers. The toxic words are synthetic."""

import zlib
from itertools import combinations
from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from brinelab.llm import quality_classifier, queries, stems, toxicity
from brinelab.llm.factorisation import FactorisationMachine, train
from brinelab.llm.labels import SampleLimit, labelled_sample
from tests.llm.support import corpus, edge_case_rows, generate_prose
from tests.support.builders import make_df
from tests.support.compare import assert_same_rows, collect_rows

LABELS_SCHEMA = "doc_id bigint, label bigint"
TOXIC_WORDS = ("zork", "blargface", "grue", "fnörd")
CLASSIFIERS = [
    (quality_classifier, quality_classifier.with_quality),
    (toxicity, toxicity.with_toxicity),
]


def test_linear_time_score_matches_pairwise_sum():
    rng = np.random.default_rng(0)
    parameters = rng.normal(size=(30, 5))
    indices = np.array([3, 7, 8, 21])
    values = rng.normal(size=4)
    factors = parameters[:, 1:]
    pairwise_sum = sum(
        factors[i] @ factors[j] * x * y
        for (i, x), (j, y) in combinations(zip(indices, values), 2)
    )
    score = FactorisationMachine(0.5, parameters).log_odds((indices, values))
    assert score == pytest.approx(0.5 + parameters[indices, 0] @ values + pairwise_sum)


def test_factorisation_machine_learns_xor():
    vectors = [
        (np.array([first, 2 + second]), np.ones(2, np.float32))
        for first in (0, 1)
        for second in (0, 1)
    ]
    model = train(vectors * 100, np.array([0, 1, 1, 0] * 100), dimensions=4)
    assert [model.log_odds(vector) > 0 for vector in vectors] == [
        False,
        True,
        True,
        False,
    ]


@pytest.mark.parametrize(
    ("query", "label", "rare", "least"),
    [
        (queries.quality_scores, "quality", 0, 0.95),
        (queries.toxicity_scores, "toxic", 1, 0.9),
    ],
)
def test_held_out_precision_and_recall(spark, data_root, query, label, rare, least):
    scores = query(spark, str(data_root / "sf0.1")).toPandas()
    assert scores["score"].between(0, 1).all()
    assert list(scores["held_out"]) == [
        zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in scores["doc_id"]
    ]
    held_out = scores[scores["held_out"]].merge(
        pd.read_parquet(data_root / "sf0.1/labels.parquet")
    )
    predicted = held_out["predicted"] == rare
    actual = held_out[label] == rare
    assert (predicted & actual).sum() >= least * max(predicted.sum(), actual.sum()) > 50


@pytest.mark.parametrize("query", [queries.quality_scores, queries.toxicity_scores])
def test_scores_ignore_held_out_labels_language_source_and_row_order(
    spark, corpus_dir, tmp_path, query
):
    documents, labels = (
        pd.read_parquet(f"{corpus_dir}/{name}.parquet")
        for name in ("documents", "labels")
    )
    held_out_mask = [
        zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in labels["doc_id"]
    ]
    labels.loc[held_out_mask, ["quality", "toxic"]] ^= 1
    labels.to_parquet(tmp_path / "labels.parquet")
    documents[::-1].assign(lang="xx", source="yy").to_parquet(
        tmp_path / "documents.parquet", index=False
    )
    assert_same_rows(
        query(spark, str(tmp_path)), collect_rows(query(spark, corpus_dir))
    )


def test_detects_toxic_words_at_end_of_long_text(spark):
    rng = Random(0)
    texts = [
        f"{generate_prose(rng, 60)} {' '.join(rng.choices(TOXIC_WORDS, k=3 * (k % 5 == 0)))}"
        for k in range(300)
    ]
    model = toxicity.fit(
        corpus(spark, texts),
        make_df(spark, [(k, int(k % 5 == 0)) for k in range(300)], LABELS_SCHEMA),
    )
    long_text = generate_prose(rng, 200_000)
    test_texts = [
        long_text,
        f"{long_text} ZORK, grue! FNÖRD",
        "You grue, you zork.",
        "gruel and zorks",
        None,
    ]
    assert sorted(
        collect_rows(
            toxicity.drop_toxic(corpus(spark, test_texts), model).select("doc_id")
        )
    ) == [(0,), (3,), (4,)]


def test_detects_unseen_toxic_word_forms_but_not_benign_words_with_same_prefix(spark):
    rng = Random(0)
    toxic = [f"{generate_prose(rng, 60)} Blärg{k}a blärg{k}os" for k in range(40)]
    benign = [
        f"{generate_prose(rng, 60)} {'blärgberry blärgwood' * (k < 2)}"
        for k in range(260)
    ]
    labels = make_df(spark, [(k, int(k < 40)) for k in range(300)], LABELS_SCHEMA)
    model = toxicity.fit(corpus(spark, toxic + benign), labels)
    test_texts = [
        f"{generate_prose(rng, 60)} {suffix}"
        for suffix in ("BLÄRGISSIMO!", "blärgberry blärgwood", "unblärg", "")
    ]
    assert sorted(
        collect_rows(
            toxicity.drop_toxic(corpus(spark, test_texts), model).select("doc_id")
        )
    ) == [(1,), (2,), (3,)]


def test_does_not_learn_prefix_of_frequent_toxic_word_as_stem():
    rng = Random(0)
    toxic = [
        f"{generate_prose(rng, 60)} zorker {'zorka zorkb zorkc' * (k == 0)}"
        for k in range(40)
    ]
    benign = [generate_prose(rng, 60) for _ in range(260)]
    stem_model = stems.learn_stems(
        *[
            [stems.encode_words(text.encode()) for text in texts]
            for texts in (toxic, benign)
        ]
    )
    test_words = stems.encode_words(b"zorker zorka zorkdom")
    assert stem_model.symbols(test_words).tolist() == test_words["hash"].tolist()


def test_quality_classifier_uses_metadata_features(spark):
    rng = Random(0)
    documents = corpus(spark, [generate_prose(rng, 30) for _ in range(400)]).withColumn(
        "crawl", F.col("doc_id") % 2
    )
    model = quality_classifier.fit(
        documents,
        make_df(spark, [(k, k % 2) for k in range(300)], LABELS_SCHEMA),
        ["crawl"],
    )
    held_out = quality_classifier.with_quality(documents.where("doc_id >= 300"), model)
    assert all(
        (score > 0.5) == crawl
        for score, crawl in collect_rows(held_out.select("score", "crawl"))
    )


def test_labelled_sample_is_bounded_and_deduplicated(spark):
    documents = corpus(spark, ["copy"] * 50 + [f"text {k:05}" for k in range(50)])
    labels = make_df(spark, [(k, int(k == 7)) for k in range(100)], LABELS_SCHEMA)
    texts, classes = labelled_sample(documents, labels, F.col("text"), SampleLimit())
    assert len(texts) == 51 and [
        text for text, label in zip(texts.to_pylist(), classes) if label
    ] == ["copy"]
    assert (
        len(
            labelled_sample(documents, labels, F.col("text"), SampleLimit(documents=9))[
                0
            ]
        )
        == 9
    )
    texts, _ = labelled_sample(
        documents, labels, F.col("text"), SampleLimit(text_bytes=100)
    )
    assert 90 < len("".join(texts.to_pylist())) <= 100


@pytest.mark.parametrize(("classifier", "scored"), CLASSIFIERS)
def test_scores_all_edge_case_rows_and_gives_duplicates_equal_scores(
    spark, odd, classifier, scored
):
    labels = make_df(
        spark,
        [(1, 0), (4, 1), (6, 1), (6, 0), (5, None), (None, 1), (2**62, 0), (99, 1)],
        LABELS_SCHEMA,
    )
    result = scored(odd, classifier.fit(odd, labels))
    scores = collect_rows(result.select(F.md5(F.coalesce("text", F.lit(""))), "score"))
    assert len(result.columns) == len(odd.columns) and len(scores) == len(
        edge_case_rows()
    )
    assert all(0 <= score <= 1 for _, score in scores) and len(set(scores)) == len(
        dict(scores)
    )


@pytest.mark.parametrize(
    ("classifier", "scored", "score"), [(*CLASSIFIERS[0], 0.5), (*CLASSIFIERS[1], 0.0)]
)
def test_empty_training_set_rejects_no_documents(
    spark, empty, classifier, scored, score
):
    model = classifier.fit(empty, make_df(spark, [], LABELS_SCHEMA))
    assert (
        collect_rows(scored(corpus(spark, ["a b", None]), model).select("score"))
        == [(score,)] * 2
    )
    assert collect_rows(scored(empty, model)) == []
