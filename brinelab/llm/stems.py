"""Feature selection for a text class: discriminative words and the stems shared by their inflected forms.

In an inflected language, individual word forms are too rare to learn, and most never appear in the labelled data.
Stems are learned from the labelled texts alone, so no language-specific stemmer is needed.
"""

from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np

from brinelab.llm import words
from brinelab.llm.frames import flag_group_starts

# A word's hash and its first eight bytes as an integer. Words that share a prefix form a contiguous range of heads.
WORD_DTYPE = np.dtype([("hash", np.uint64), ("head", np.uint64)])

_STEM_BYTE_LENGTHS = range(4, 9)
_MIN_FORMS = 3
# Minimum log-likelihood ratio and odds ratio for a word to count as discriminative for a class.
_MIN_LOG_LIKELIHOOD_RATIO = 7.0
_MIN_ODDS_RATIO = 20.0


@dataclass(frozen=True)
class Stems:
    """Learned stems, stored in ``bounds`` as the sorted endpoints of half-open ``head`` ranges.

    ``exceptions`` holds the hashes of words left unstemmed: those discriminative alone or seen in negative examples.
    """

    bounds: np.ndarray = field(default_factory=lambda: np.empty(0, np.uint64))
    exceptions: frozenset[int] = frozenset()

    def symbols(self, text: np.ndarray) -> np.ndarray:
        """Map each word to a 64-bit symbol. Rare forms of a stem share one symbol; other words keep their hash."""
        symbols = text["hash"].copy()
        bound_indices = self.bounds.searchsorted(text["head"], "right")
        for i in np.flatnonzero(bound_indices & 1).tolist():
            if int(symbols[i]) not in self.exceptions:
                symbols[i] = int(bound_indices[i]) * words.HASH_MULTIPLIER % 2**64
        return symbols


def encode_words(text: bytes) -> np.ndarray:
    """Encode each word as a ``WORD_DTYPE`` record, ignoring case and ASCII punctuation."""
    normalised = words.normalise_text(text.decode(errors="replace").lower().encode())
    heads = np.fromiter(words.words(normalised), "S8").view(">u8").astype(np.uint64)
    return (
        np.column_stack([words.word_hashes(normalised), heads]).ravel().view(WORD_DTYPE)
    )


def learn_stems(
    positives: Sequence[np.ndarray], negatives: Sequence[np.ndarray]
) -> Stems:
    """Learn the shortest prefixes that are overrepresented in ``positives`` and shared by several rare words there."""
    discriminative = find_discriminative_symbols(
        *[[text["hash"] for text in texts] for texts in (positives, negatives)]
    )
    positives = [
        text[_count_in_sorted(discriminative, text["hash"]) == 0] for text in positives
    ]
    rare_words = np.frombuffer(b"".join(positives), WORD_DTYPE)
    forms = np.sort(
        rare_words["head"][np.unique(rare_words["hash"], return_index=True)[1]]
    )

    heads_by_class = [
        _Occurrences([text["head"] for text in texts])
        for texts in (positives, negatives)
    ]
    bounds = np.empty(0, np.uint64)
    for length in _STEM_BYTE_LENGTHS:
        shift = 8 * (8 - length)
        prefixes = _is_overrepresented(
            *[heads.once_per_text(shift) for heads in heads_by_class]
        )
        prefixes = prefixes[
            (_count_in_sorted(forms >> shift, prefixes) >= _MIN_FORMS)
            & ~_is_within_ranges(bounds, prefixes << shift)
        ]
        bounds = np.sort(
            np.concatenate([bounds, prefixes << shift, (prefixes + 1) << shift])
        )
    negative_hashes = (
        word
        for text in negatives
        for word in text["hash"][_is_within_ranges(bounds, text["head"])].tolist()
    )
    return Stems(bounds, frozenset(negative_hashes).union(discriminative.tolist()))


def find_discriminative_symbols(
    positives: Sequence[np.ndarray], negatives: Sequence[np.ndarray]
) -> np.ndarray:
    """Return the symbols that occur in significantly more positive examples than expected by chance."""
    return _is_overrepresented(
        *[_Occurrences(texts).once_per_text() for texts in (positives, negatives)]
    )


class _Occurrences:
    """Values from multiple texts, sorted within each text and concatenated into one array."""

    def __init__(self, texts: Sequence[np.ndarray]):
        self.values = np.concatenate([np.empty(0, np.uint64), *map(np.sort, texts)])
        self.owners = np.repeat(
            np.arange(len(texts), dtype=np.int32), np.fromiter(map(len, texts), int)
        )

    def once_per_text(self, shift: int = 0) -> np.ndarray:
        """Return the values right-shifted by ``shift`` bits, deduplicated within each text and sorted."""
        values = self.values >> shift
        return np.sort(values[flag_group_starts(self.owners, values)])


def _is_overrepresented(pos_values: np.ndarray, neg_values: np.ndarray) -> np.ndarray:
    """Return the values overrepresented in the positive class, using a binomial likelihood-ratio test."""
    vocabulary, pos_counts = np.unique_counts(pos_values)
    neg_counts = _count_in_sorted(neg_values, vocabulary)
    prior = (len(pos_values) + 1) / (len(pos_values) + len(neg_values) + 2)
    expected_pos = (pos_counts + neg_counts) * prior
    expected_neg = (pos_counts + neg_counts) * (1 - prior)
    llr = pos_counts * np.log(pos_counts / expected_pos) + neg_counts * np.log(
        np.maximum(neg_counts, 1) / expected_neg
    )
    return vocabulary[
        (llr >= _MIN_LOG_LIKELIHOOD_RATIO)
        & (pos_counts / prior >= _MIN_ODDS_RATIO * neg_counts / (1 - prior))
    ]


def _count_in_sorted(sorted_array: np.ndarray, values: np.ndarray) -> np.ndarray:
    return sorted_array.searchsorted(values, "right") - sorted_array.searchsorted(
        values, "left"
    )


def _is_within_ranges(bounds: np.ndarray, heads: np.ndarray) -> np.ndarray:
    return bounds.searchsorted(heads, "right") % 2 == 1
