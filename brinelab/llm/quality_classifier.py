"""Document quality classifier: a factorisation machine over hashed words, structural statistics and metadata.

The pairwise terms capture feature interactions, such as a high symbol ratio combined with a low word count.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brinelab.llm import factorisation, words
from brinelab.llm.frames import make_document_udf, text_bytes
from brinelab.llm.labels import SampleLimit, labelled_sample, sigmoid

THRESHOLD = 0.3

# Uppercase, digits, punctuation, exclamation and question marks, other symbols, spaces and tabs, non-ASCII bytes.
_BYTE_CLASSES = (
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b".,;:",
    b"!?",
    b"#$%&*+/<=>@[\\]^_`{|}~",
    b" \t",
    bytes(range(128, 256)),
)
_BYTE_CLASS_MEMBERSHIP = np.array(
    [[code in members for code in range(256)] for members in _BYTE_CLASSES], float
)
_NUM_STATISTICS = len(_BYTE_CLASSES) + 8
_NUM_KNOTS = 24

# The feature vector concatenates word buckets, metadata buckets and the knots of each statistic.
_WORD_BUCKETS = 2**16
_METADATA_BUCKETS = 2**12
_KNOT_OFFSET = _WORD_BUCKETS + _METADATA_BUCKETS
_NUM_FEATURES = _KNOT_OFFSET + _NUM_STATISTICS * _NUM_KNOTS


@dataclass(frozen=True)
class QualityModel:
    """A trained factorisation machine and the SQL expressions for its metadata features."""

    machine: factorisation.FactorisationMachine
    metadata: tuple[str, ...]

    def score(self) -> Column:
        """Return the probability that a document is high quality. Null and empty texts are scored like any other."""

        def predict_proba(text: bytes, categories: list[int]) -> float:
            return float(
                sigmoid(self.machine.log_odds(_extract_features(text, categories)))
            )

        return make_document_udf(predict_proba, "double")(
            text_bytes(), _hash_metadata(self.metadata)
        )


def fit(
    documents: DataFrame,
    labels: DataFrame,
    metadata: Sequence[str] = (),
    limit: SampleLimit = SampleLimit(),
) -> QualityModel:
    """Train on a bounded sample of the documents in ``labels`` (``doc_id``, ``label``: 1 for high quality).

    ``metadata`` lists columns or SQL expressions to use as categorical features; null is a separate category.
    If there are no labelled documents, the model scores every text 0.5.
    """
    features_udf = make_document_udf(
        _extract_features, "struct<indices: array<int>, values: array<float>>"
    )
    features, targets = labelled_sample(
        documents, labels, features_udf(text_bytes(), _hash_metadata(metadata)), limit
    )
    vectors = [
        (row["indices"].values.to_numpy(), row["values"].values.to_numpy())
        for row in features
    ]
    return QualityModel(
        factorisation.train(vectors, targets, _NUM_FEATURES), tuple(metadata)
    )


def with_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score`` to every row, without a shuffle. Rows with the same text and metadata get the same score."""
    return documents.withColumn("score", model.score())


def _hash_metadata(metadata: Sequence[str]) -> Column:
    hashes = [
        F.xxhash64(F.lit(field), F.expr(field).cast("string")) for field in metadata
    ]
    return F.array_distinct(
        F.array(*[F.pmod(value, _METADATA_BUCKETS) for value in hashes]).cast(
            "array<int>"
        )
    )


def _extract_features(text: bytes, categories: list[int]) -> factorisation.SparseVector:
    """Build the sparse feature vector of a document.

    It holds square-root word frequencies (unit L2 norm), one-hot categories, and the square root of each statistic
    linearly interpolated between its two nearest knots.
    """
    hashes = words.word_hashes(words.normalise_text(text))
    buckets, counts = np.unique_counts((hashes % _WORD_BUCKETS).astype(np.int32))
    upper_weight, lower_knot = np.modf(
        np.sqrt(_compute_text_statistics(text, hashes, counts)).clip(0, 0.999)
        * (_NUM_KNOTS - 1)
    )
    knots = _KNOT_OFFSET + np.arange(_NUM_STATISTICS) * _NUM_KNOTS + lower_knot
    indices = [buckets, np.add(categories, _WORD_BUCKETS), knots, knots + 1]
    values = [
        np.sqrt(counts / max(len(hashes), 1)),
        np.ones(len(categories)),
        1 - upper_weight,
        upper_weight,
    ]
    return np.concatenate(indices).astype(np.int32), np.concatenate(values).astype(
        np.float32
    )


def _compute_text_statistics(
    text: bytes, hashes: np.ndarray, word_counts: np.ndarray
) -> np.ndarray:
    """Compute character, word and line statistics of a text, scaled between 0 and 1."""
    n_bytes = max(len(text), 1)
    n_words = max(len(hashes), 1)
    lines = [line for line in text.split(b"\n") if line.strip()]
    trigrams = np.sort(words.ngram_hashes(hashes, 3))
    byte_class_ratios = (
        _BYTE_CLASS_MEMBERSHIP
        @ np.bincount(np.frombuffer(text, np.uint8), minlength=256)
        / n_bytes
    )
    structural_stats = {
        "length": (np.log2(n_words) / 20) ** 2,
        "words per byte": len(hashes) / n_bytes,
        "distinct words": len(word_counts) / n_words,
        "repeats of the commonest word": (word_counts.max(initial=1) - 1) / n_words,
        "words equal to the one before": np.count_nonzero(hashes[1:] == hashes[:-1])
        / n_words,
        "repeated trigrams": np.count_nonzero(trigrams[1:] == trigrams[:-1]) / n_words,
        "lines per word": len(lines) / n_words,
        "repeated lines": (len(lines) - len(set(lines))) / max(len(lines), 1),
    }
    return np.concatenate([byte_class_ratios, list(structural_stats.values())])
