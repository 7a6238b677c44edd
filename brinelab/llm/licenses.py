"""Detection of license texts and notices in documents by template alignment.

Matching ignores ASCII case, punctuation, comment markers and line breaks. Word counts give an upper bound on coverage,
so text windows that cannot reach the threshold are pruned before alignment without losing any matches.
"""

import math
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brinelab.llm import patience, words
from brinelab.llm.frames import (
    pack_columns,
    make_document_udf,
    text_bytes,
    unpack_columns,
)
from brinelab.llm.license_templates import TEMPLATES, LicenseTemplate
from brinelab.operators.projection import with_columns_evaluated_once

_MATCHES_SCHEMA = (
    "array<struct<license: string, coverage: double, start: bigint, end: bigint>>"
)


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_coverage: float = 0.8,
) -> DataFrame:
    """Add ``matches``, sorted best first, and the best match's ``license`` and ``coverage``, without a shuffle.

    Coverage is the fraction of a template's words that align; ``start`` and ``end`` are half-open word positions.
    When matches overlap, the one with the highest score (aligned minus missing and inserted words) is kept; ties
    are broken by start position, then license name. If nothing matches, as for null and empty texts, the list is
    empty, ``license`` is null and ``coverage`` is 0. Duplicate rows are preserved.
    """
    scan_udf = make_document_udf(
        _LicenseScanner(templates, min_coverage).matches, _MATCHES_SCHEMA
    )
    df = with_columns_evaluated_once(
        pack_columns(documents, text=text_bytes()), {"matches": scan_udf("text")}
    )
    best_match = F.get("matches", 0)
    df = df.withColumns(
        {
            "license": best_match["license"],
            "coverage": F.coalesce(best_match["coverage"], F.lit(0.0)),
        }
    )
    return unpack_columns(df, "license", "coverage", "matches")


class _CompiledTemplate(NamedTuple):
    """A template encoded as word ids. ``needed`` is the minimum number of aligned words for a match."""

    license: str
    words: list[int]
    required: set[int]
    needed: int


class _LicenseScanner:
    def __init__(self, templates: Sequence[LicenseTemplate], min_coverage: float):
        self.numbers: dict[bytes, int] = {}
        self.patterns: list[_CompiledTemplate] = []
        self.uses: dict[int, list[tuple[int, int]]] = defaultdict(list)
        for pattern_index, template in enumerate(templates):
            word_ids = self._numbered(template.text)
            required_ids = set(self._numbered(template.required))
            min_aligned = max(1, math.ceil(round(min_coverage * len(word_ids), 9)))
            self.patterns.append(
                _CompiledTemplate(template.license, word_ids, required_ids, min_aligned)
            )
            for word_id, count in Counter(word_ids).items():
                self.uses[word_id].append((pattern_index, count))

    def matches(self, text: bytes) -> list[tuple[str, float, int, int]]:
        normalised = words.normalise_text(text)
        patterns = self._possible_patterns(
            {
                self.numbers[word]
                for word in self.numbers.keys() & words.words(normalised)
            }
        )
        if not patterns:
            return []
        word_ids = np.fromiter(
            (self.numbers.get(word, -1) for word in words.words(normalised)), np.int32
        )
        candidates = {
            match
            for pattern in patterns
            for match in _iter_alignments(word_ids, pattern)
        }
        covered = np.zeros(len(word_ids), bool)
        selected = []
        for _, start, spdx_id, end, coverage in sorted(candidates):
            if not covered[start:end].any():
                covered[start:end] = True
                selected.append((spdx_id, coverage, start, end))
        return selected

    def _numbered(self, text: str) -> list[int]:
        return [
            self.numbers.setdefault(word, len(self.numbers))
            for word in words.words(words.normalise_text(text.encode()))
        ]

    def _possible_patterns(self, word_ids: set[int]) -> list[_CompiledTemplate]:
        upper_bounds = [0] * len(self.patterns)
        for word_id in word_ids:
            for pattern_index, count in self.uses[word_id]:
                upper_bounds[pattern_index] += count
        candidates = (
            pattern
            for pattern, bound in zip(self.patterns, upper_bounds)
            if bound >= pattern.needed
        )
        return [pattern for pattern in candidates if pattern.required <= word_ids]


def _iter_alignments(
    word_ids: np.ndarray, pattern: _CompiledTemplate
) -> Iterator[tuple[int, int, str, int, float]]:
    """Yield ``(cost, start, license, end, coverage)`` for each sliding window that matches the template.

    Windows are only slightly longer than the template because alignment needs unique words, which a long text lacks.
    """
    template_size = len(pattern.words)
    template_counts = Counter(pattern.words)
    starts = np.arange(0, len(word_ids), max(1, template_size // 4))
    ends = np.minimum(starts + template_size + template_size // 2, len(word_ids))
    cumulative_hits = np.concatenate([[0], np.cumsum(np.isin(word_ids, pattern.words))])
    is_candidate = cumulative_hits[ends] - cumulative_hits[starts] >= pattern.needed
    for offset, end in zip(starts[is_candidate].tolist(), ends[is_candidate].tolist()):
        window = word_ids[offset:end].tolist()
        if (Counter(window) & template_counts).total() < pattern.needed:
            continue
        positions = [pos for pos, _ in patience.align(window, pattern.words)]
        if len(positions) >= pattern.needed and pattern.required <= {
            window[pos] for pos in positions
        }:
            match_start = offset + positions[0]
            match_end = offset + positions[-1] + 1
            missing = template_size - len(positions)
            inserted = match_end - match_start - len(positions)
            yield missing + inserted - len(
                positions
            ), match_start, pattern.license, match_end, len(positions) / template_size
