"""Toxicity classification based on compression distance.

One Zstandard dictionary is trained on ordinary text and one on toxic text. Each window of a document is compressed
with the ordinary dictionary, and again with the toxic one prepended, since toxic text is mostly ordinary language
too. The score is based on the bytes saved by the toxic dictionary, calibrated on held-out documents.

Each word is encoded as a fixed-width symbol, so short and long insults have equal weight and a harmless word does
not match an insult just because they share a substring. Inflected forms of an insult map to the same symbol.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brinelab.llm import stems, words
from brinelab.llm.frames import text_bytes
from brinelab.llm.labels import SampleLimit, labelled_sample, sigmoid

THRESHOLD = 0.5

_SYMBOL_BYTES = 16
_WINDOW_WORDS = 32
_WINDOW_BYTES = _WINDOW_WORDS * _SYMBOL_BYTES
_DICTIONARY_BYTES = 2**16
# Compressed lengths can differ by this much just from rounding to whole bytes.
_ROUNDING_BYTES = 2
# Zstandard stores a window uncompressed unless it shrinks by a minimum margin; this padding guarantees that margin.
_TAIL_PADDING = bytes(32)
_NUM_FOLDS = 4


class CompressionDictionaries(NamedTuple):
    """The two Zstandard dictionaries and the stems used to map words to symbols."""

    ordinary: bytes
    toxic: bytes
    stems: stems.Stems


@dataclass(frozen=True)
class ToxicityModel:
    """Trained compression dictionaries and their calibration parameters.

    ``stray_rate`` is the baseline saving per word that ordinary text shows by chance. ``calibration`` is the
    intercept and slope that convert excess savings to log odds, so the threshold in bytes grows with text length.
    """

    dictionaries: CompressionDictionaries
    stray_rate: float
    calibration: tuple[float, float]

    def score(self, column: str = "text") -> Column:
        """Return the probability that a text is toxic. Null and empty texts score like texts with no savings."""

        def score_batch(texts: pa.Array) -> pa.Array:
            scorer = _make_savings_scorer(self.dictionaries)
            stats = np.reshape(
                [scorer(stems.encode_words(text.as_py())) for text in texts], (-1, 3)
            )
            return pa.array(
                sigmoid(
                    _build_calibration_features(*stats.T, self.stray_rate)
                    @ self.calibration
                )
            )

        return F.arrow_udf(score_batch, "double")(text_bytes(column))


def fit(
    documents: DataFrame, labels: DataFrame, limit: SampleLimit = SampleLimit()
) -> ToxicityModel:
    """Train on a bounded sample of the documents in ``labels`` (``doc_id``, ``label``: 1 for toxic).

    If the sample does not contain both classes, the model scores every text 0.
    """
    texts, classes = labelled_sample(documents, labels, text_bytes(), limit)
    if len(set(classes)) < 2:
        return ToxicityModel(
            CompressionDictionaries(b"", b"", stems.Stems()), 1.0, (-np.inf, 0.0)
        )
    examples = list(
        _skip_near_duplicates(
            (stems.encode_words(text.as_py()) for text in texts), classes
        )
    )

    stats = np.zeros((len(examples), 3))
    targets = np.array([label for _, label in examples])
    for fold in range(min(_NUM_FOLDS, len(examples))):
        train_examples = [
            example for i, example in enumerate(examples) if i % _NUM_FOLDS != fold
        ]
        scorer = _make_savings_scorer(_train_dictionaries(train_examples))
        stats[fold::_NUM_FOLDS] = [
            scorer(text) for text, _ in examples[fold::_NUM_FOLDS]
        ]
    baseline_savings, _, ordinary_word_count = stats[targets == 0].sum(axis=0) + 1
    baseline_rate = baseline_savings / ordinary_word_count
    calibration = _fit_logistic_regression(
        _build_calibration_features(*stats.T, baseline_rate), targets
    )
    return ToxicityModel(_train_dictionaries(examples), baseline_rate, calibration)


def with_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``score`` column. It depends only on the text, so duplicates get the same score."""
    return documents.withColumn("score", model.score())


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold``, unchanged."""
    return documents.filter(model.score() < threshold)


def _iter_windows(text: np.ndarray) -> Iterator[bytes]:
    symbols = np.column_stack([text, ~text]).tobytes()
    return (
        symbols[start : start + _WINDOW_BYTES]
        for start in range(0, len(symbols), _WINDOW_BYTES)
    )


def _make_savings_scorer(
    dictionaries: CompressionDictionaries,
) -> Callable[[np.ndarray], tuple[float, float, int]]:
    """Build a scorer that maps a text to (total symbols saved, peak over two adjacent windows, word count)."""
    ordinary, toxic, stemmer = dictionaries
    compress_ordinary = _make_compressor(ordinary)
    compress_toxic = _make_compressor(toxic + ordinary)

    def compute_savings(text: np.ndarray) -> tuple[float, float, int]:
        padded = (
            window + _TAIL_PADDING for window in _iter_windows(stemmer.symbols(text))
        )
        differences = (
            len(compress_ordinary(window)) - len(compress_toxic(window))
            for window in padded
        )
        savings = [
            saved / _SYMBOL_BYTES if saved > _ROUNDING_BYTES else 0.0
            for saved in differences
        ]
        return sum(savings), max(map(sum, pairwise(savings)), default=0.0), len(text)

    return compute_savings


def _build_calibration_features(
    total: np.ndarray, peak: np.ndarray, n_words: np.ndarray, baseline_rate: float
) -> np.ndarray:
    """Build an intercept and a log-likelihood ratio feature. Scoring the peak passage avoids dilution in long texts."""
    passage_words = 2 * _WINDOW_WORDS
    overall_llr = _poisson_log_likelihood_ratio(total, baseline_rate * (n_words + 1))
    peak_llr = _poisson_log_likelihood_ratio(
        peak, baseline_rate * passage_words
    ) - np.log1p(n_words / passage_words)
    return np.column_stack(
        [np.ones(len(total)), np.log1p(np.maximum(overall_llr, peak_llr))]
    )


def _poisson_log_likelihood_ratio(
    observed: np.ndarray, expected: np.ndarray | float
) -> np.ndarray:
    """Return the one-sided log-likelihood ratio against a Poisson baseline, non-decreasing in ``observed``."""
    clipped = np.maximum(observed, expected)
    return clipped * np.log(clipped / expected) - clipped + expected


def _make_compressor(dictionary: bytes) -> Callable[[bytes], bytes]:
    """Build a greedy compressor. Faster strategies miss matches at random, which would make the savings too noisy."""
    params = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_GREEDY,
        min_match=6,
        search_log=4,
        hash_log=18,
        chain_log=18,
        window_log=18,
    )
    zstd_dict = zstandard.ZstdCompressionDict(
        dictionary + _TAIL_PADDING, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    zstd_dict.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(
        dict_data=zstd_dict, compression_params=params
    ).compress


def _train_dictionaries(
    examples: Sequence[tuple[np.ndarray, int]],
) -> CompressionDictionaries:
    """Train both dictionaries. Labels are document-level, so ordinary words are filtered out of the toxic texts."""
    ordinary, toxic = (
        [text for text, label in examples if label == target] for target in (0, 1)
    )
    stemmer = stems.learn_stems(toxic, ordinary)
    ordinary, toxic = (list(map(stemmer.symbols, texts)) for texts in (ordinary, toxic))
    toxic_symbols = stems.find_discriminative_symbols(toxic, ordinary)
    return CompressionDictionaries(
        _train_zstd_dictionary(ordinary),
        _train_zstd_dictionary([text[np.isin(text, toxic_symbols)] for text in toxic]),
        stemmer,
    )


def _train_zstd_dictionary(texts: Sequence[np.ndarray]) -> bytes:
    """Train a dictionary on a sample of up to about 100 times its size. Input that already fits is used as is."""
    total_bytes = sum(map(len, texts)) * _SYMBOL_BYTES
    windows = (window for text in texts for window in _iter_windows(text))
    if total_bytes <= _DICTIONARY_BYTES:
        return b"".join(windows)
    stride = 1 + total_bytes // (100 * _DICTIONARY_BYTES)
    samples = [window for i, window in enumerate(windows) if i % stride == 0]
    return zstandard.train_dictionary(
        _DICTIONARY_BYTES, samples, k=2 * _SYMBOL_BYTES, d=8, split_point=1.0
    ).as_bytes()


def _skip_near_duplicates(
    texts: Iterable[np.ndarray], classes: np.ndarray
) -> Iterator[tuple[np.ndarray, int]]:
    """Skip texts whose bottom-k shingle hashes were mostly seen. Duplicates make all their words look discriminative."""
    seen = set()
    for text, label in zip(texts, classes):
        sketch = {
            (label, shingle)
            for shingle in np.sort(words.ngram_hashes(text["hash"], 5))[:16].tolist()
        }
        if 2 * len(sketch & seen) <= len(sketch):
            yield text, label
        seen |= sketch


def _fit_logistic_regression(
    features: np.ndarray, targets: np.ndarray, l2_penalty: float = 0.05
) -> tuple[float, ...]:
    """Fit the weights with Newton's method, capping the step size to avoid overshooting on separable classes."""
    weights = np.zeros(features.shape[1])
    for _ in range(100):
        probs = sigmoid(features @ weights)
        hessian = (features.T * probs * (1 - probs)) @ features + l2_penalty * np.eye(
            len(weights)
        )
        step = np.linalg.solve(
            hessian, features.T @ (probs - targets) + l2_penalty * weights
        )
        weights -= step / max(1.0, np.abs(step).max())
    return tuple(weights.tolist())
