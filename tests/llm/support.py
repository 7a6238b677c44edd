"""Small synthetic corpora for tests."""

import re
import zlib
from collections.abc import Iterable
from random import Random

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from brinelab.llm.corpus import resolve_tokenizer_path
from tests.support.builders import make_df

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string, source string"

# Names that collide with the operators' intermediate and output columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "row",
    "Score",
    "n_words",
    "spans",
    "found",
    "digest",
    "fingerprint",
    "matches",
    "size",
    "unit",
    "copies",
    "group",
    "x",
    "draw",
    "label",
    "shard",
    "start",
    "count",
    "_found",
    "_once_found",
    "odd.na`me",
)

_SYLLABLES = "ba ko mi tu re sal von ië ché lun dar es ot ga pi nor".split()


def split(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def encode_texts(
    texts: Iterable[str | None], tokenizer_path: str | None = None
) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(tokenizer_path or resolve_tokenizer_path())
    return [
        encoding.ids
        for encoding in tokenizer.encode_batch(
            [text or "" for text in texts], add_special_tokens=False
        )
    ]


def checksum(ids: list[int]) -> int:
    return zlib.crc32(np.array([*ids, 0], "<u4").tobytes())


def generate_prose(rng: Random, n_words: int) -> str:
    """Generate random sentences and lines in which word 5-grams almost never repeat."""
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    sentences = [
        " ".join(words[start : start + 9]) + "." for start in range(0, n_words, 9)
    ]
    return "".join(
        sentence.capitalize() + rng.choice("  \n") for sentence in sentences
    ).rstrip()


def corpus(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a documents DataFrame with sequential IDs from 0 and a single language and source."""
    return make_df(
        spark,
        [(doc_id, text, "en", "web") for doc_id, text in enumerate(texts)],
        DOCUMENTS_SCHEMA,
    )


def edge_case_rows() -> list[tuple]:
    """Return rows covering nulls in every column; empty, blank and very long texts; and duplicate texts, rows and IDs."""
    rng = Random(0)
    duplicate_text = generate_prose(rng, 120)
    return [
        (1, None, "en", "a"),
        (2, "", None, "a"),
        (3, " \t\r\n\x0b\x0c", "en", None),
        (None, generate_prose(rng, 70), None, None),
        (None, None, None, None),
        (4, "one", "en", "b"),
        (5, "\U0001f41f\u00a0no\u2028break\x85here \x00 \x1f İİ ÀB", "de", "b"),
        (6, duplicate_text, "en", "a"),
        (6, duplicate_text, "en", "a"),
        (6, generate_prose(rng, 90), "en", "b"),
        (-7, duplicate_text, "fr", "é"),
        (2**62, generate_prose(rng, 170_000), "en", "a"),
        (8, "x" * 30_000, "en", "B"),
    ]


def with_conflicting_columns(documents: DataFrame) -> DataFrame:
    return documents.select(
        "*", *[F.lit("theirs").alias(name) for name in CONFLICTING_COLUMNS]
    )


def edge_case_corpus(spark: SparkSession) -> DataFrame:
    return with_conflicting_columns(make_df(spark, edge_case_rows(), DOCUMENTS_SCHEMA))
