"""Alignment of two word sequences using the patience diff algorithm."""

from bisect import bisect_left
from collections import Counter
from collections.abc import Hashable, Sequence
from itertools import pairwise

Pair = tuple[int, int]


def align(text: Sequence[Hashable], template: Sequence[Hashable]) -> list[Pair]:
    """Return the (text, template) position pairs of matching words, increasing in both positions.

    Words that occur exactly once on each side are candidate anchors, and their longest increasing subsequence is kept.
    The gaps between anchors are aligned in the same way, since a word that repeats overall can be unique within a gap.
    """
    pairs = []
    gaps = [(range(len(text)), range(len(template)))]
    while gaps:
        text_span, template_span = gaps.pop()
        for edge, rest in ((-1, slice(-1)), (0, slice(1, None))):
            while (
                text_span
                and template_span
                and text[text_span[edge]] == template[template_span[edge]]
            ):
                pairs.append((text_span[edge], template_span[edge]))
                text_span = text_span[rest]
                template_span = template_span[rest]
        if not (text_span and template_span):
            continue
        text_index, template_index = _unique_word_positions(
            text, text_span
        ), _unique_word_positions(template, template_span)
        candidates = [
            (pos, template_index[word])
            for word, pos in text_index.items()
            if word in template_index
        ]
        if anchors := longest_increasing_subsequence(candidates):
            pairs += anchors
            bounds = [
                (text_span.start - 1, template_span.start - 1),
                *anchors,
                (text_span.stop, template_span.stop),
            ]
            gaps += [
                (range(a[0] + 1, b[0]), range(a[1] + 1, b[1]))
                for a, b in pairwise(bounds)
            ]
    return sorted(pairs)


def longest_increasing_subsequence(pairs: Sequence[Pair]) -> list[Pair]:
    """Return a longest subsequence of pairs whose second elements increase, using patience sorting."""
    pile_tops: list[int] = []
    predecessors: list[int | None] = []
    for index, (_, value) in enumerate(pairs):
        pile = bisect_left(pile_tops, value, key=lambda top: pairs[top][1])
        predecessors.append(pile_tops[pile - 1] if pile else None)
        pile_tops[pile : pile + 1] = [index]
    subsequence = []
    index = pile_tops[-1] if pile_tops else None
    while index is not None:
        subsequence.append(pairs[index])
        index = predecessors[index]
    return subsequence[::-1]


def _unique_word_positions(
    words: Sequence[Hashable], span: range
) -> dict[Hashable, int]:
    counts = Counter(words[span.start : span.stop])
    return {words[pos]: pos for pos in span if counts[words[pos]] == 1}
