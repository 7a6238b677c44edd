"""Per-partition steps of a sparse suffix array: sample suffixes, extract them, and compare sorted neighbours.

A *window* is a sequence of ``length`` words, and its *anchor* is the position of its smallest ``head_words``-gram, or
minimiser. Equal windows have their anchor at the same offset, so suffixes are needed only at anchors. Each suffix holds
the words of the consecutive windows that share its anchor, whose start positions range from ``first`` to ``last``.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from brinelab.llm import words
from brinelab.llm.frames import flag_group_starts, rebatch_by_group

DOCUMENT_KEY = ["doc_id", "digest"]
ANCHOR_SCHEMA = (
    "doc_id bigint, digest bigint, head bigint, position int, first int, last int"
)
SUFFIX_SCHEMA = f"{ANCHOR_SCHEMA}, blocks bigint, before binary, suffix binary"
MATCH_SCHEMA = "doc_id bigint, digest bigint, start bigint, end bigint, later boolean, window bigint"

_WORD_BATCH_SIZE = 2**16
_DOCUMENT_BATCH_SIZE = 500


@dataclass(frozen=True)
class SparseSuffixes:
    """Sparse suffix array steps, implemented as ``mapInArrow`` functions."""

    length: int
    head_words: int

    @property
    def reach(self) -> int:
        """Maximum offset of an anchor from the start of its window, in words."""
        return self.length - self.head_words

    def anchors(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the anchors of each ``text``, with the hash of their leading n-gram as ``head``."""
        for batch in _split_batches(batches):
            minimisers = [self._minimisers(text.as_py()) for text in batch["text"]]
            heads, *position_arrays = map(np.concatenate, zip(*minimisers))
            doc_keys = batch.select(DOCUMENT_KEY).take(
                np.repeat(
                    np.arange(len(batch)), [len(arrays[0]) for arrays in minimisers]
                )
            )
            columns = [
                *doc_keys.columns,
                heads.view(np.int64),
                *[array.astype(np.int32) for array in position_arrays],
            ]
            yield pa.record_batch(
                columns, names=[*DOCUMENT_KEY, "head", "position", "first", "last"]
            )

    def suffixes(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Extract the left context (``before``) and ``suffix`` of each of a text's ``anchors`` as 32-bit symbols."""
        seen = set()
        for batch in _split_batches(batches):
            rows, before, after = [], [], []
            for row, doc_key in enumerate(
                zip(*[batch[key].to_pylist() for key in DOCUMENT_KEY])
            ):
                if doc_key in seen:
                    continue
                seen.add(doc_key)
                rows.append(row)
                symbols = words.word_hashes(batch["text"][row].as_py()).astype(
                    np.uint32
                )
                anchors = batch["anchors"][row].values
                positions = [
                    anchors.field(name).to_numpy().tolist()
                    for name in ("first", "position", "last")
                ]
                for first, position, last in zip(*positions):
                    before.append(symbols[first:position].tobytes())
                    after.append(symbols[position : last + self.length].tobytes())
            if rows:
                anchor_lists = batch["anchors"].take(rows)
                doc_keys = (
                    batch.select(DOCUMENT_KEY)
                    .take(rows)
                    .take(anchor_lists.value_parent_indices())
                )
                anchors = pa.RecordBatch.from_struct_array(anchor_lists.flatten())
                columns = [
                    *doc_keys.columns,
                    *anchors.columns,
                    pa.array(before),
                    pa.array(after),
                ]
                yield pa.record_batch(
                    columns,
                    names=[*DOCUMENT_KEY, *anchors.column_names, "before", "suffix"],
                )

    def matches(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Find repeated spans among suffixes sorted within each ``head`` and ``block``.

        Adjacent suffixes are compared rightwards from the anchor. Matches are then extended left one word at a time:
        a stable sort on that word orders the extended suffixes, so equal windows are adjacent again. ``later`` flags
        spans that have an earlier occurrence. If a head is split across blocks, each block also emits its first
        occurrence of every window, with its hash in ``window``, for comparison across blocks.
        """
        for table in rebatch_by_group(batches, ["head", "block"]):
            head, position, first, last = (
                table[name].to_numpy() for name in ("head", "position", "first", "last")
            )
            group_ids = np.cumsum(flag_group_starts(head, table["block"].to_numpy()))
            is_multi_block = table["blocks"].to_numpy() > 1
            symbols, rank = self._aligned_symbols(table), _rank_in_corpus_order(table)
            repeated, later = np.zeros((2, len(table), self.reach + 1), bool)

            order = np.arange(len(table))
            for column in range(self.reach, -1, -1):
                order = order[
                    np.argsort(
                        group_ids[order] << 32 | symbols[order, column], kind="stable"
                    )
                ]
                start = position - self.reach + column
                rows = order[((first <= start) & (start <= last))[order]]
                windows = symbols[rows, column : column + self.length]
                is_run_start = flag_group_starts(group_ids[rows])
                is_run_start[1:] |= (windows[1:] != windows[:-1]).any(axis=1)
                run_starts, run_ids = (
                    np.flatnonzero(is_run_start),
                    np.cumsum(is_run_start) - 1,
                )
                earliest, latest = (
                    ufunc.reduceat(rank[rows], run_starts)[run_ids]
                    for ufunc in (np.minimum, np.maximum)
                )
                repeated[rows, column], later[rows, column] = (
                    earliest < latest,
                    earliest < rank[rows],
                )

                if (
                    is_unresolved := is_multi_block[rows] & (earliest == rank[rows])
                ).any():
                    rows = rows[is_unresolved]
                    hashes = (
                        words.row_hashes(windows[is_unresolved]).view(np.int64)
                        ^ head[rows]
                    )
                    yield from _build_span_batches(
                        table,
                        rows,
                        start[rows],
                        start[rows] + self.length,
                        False,
                        hashes,
                    )

            # Every window of a suffix contains its anchor, so the repeated windows merge into a single span.
            for flags, is_later in ((repeated & ~later, False), (later, True)):
                rows = np.flatnonzero(flags.any(axis=1))
                leftmost = position[rows] - self.reach + flags[rows].argmax(axis=1)
                rightmost = position[rows] - flags[rows, ::-1].argmax(axis=1)
                yield from _build_span_batches(
                    table, rows, leftmost, rightmost + self.length, is_later
                )

    def _minimisers(self, text: bytes) -> tuple[np.ndarray, ...]:
        ngrams = words.ngram_hashes(words.word_hashes(text), self.head_words)
        positions = np.arange(max(0, len(ngrams) - self.reach))
        for start in range(0, len(positions), _WORD_BATCH_SIZE):
            windows = sliding_window_view(
                ngrams[start : start + _WORD_BATCH_SIZE + self.reach], self.reach + 1
            )
            positions[start : start + _WORD_BATCH_SIZE] += windows.argmin(axis=1)
        first = np.flatnonzero(flag_group_starts(positions))
        return (
            ngrams[positions[first]],
            positions[first],
            first,
            np.append(first, len(positions))[1:] - 1,
        )

    def _aligned_symbols(self, table: pa.Table) -> np.ndarray:
        """Return a zero-padded matrix with one row per suffix and the anchors aligned at column ``reach``."""
        left_bytes = 4 * self.reach
        right_bytes = 4 * self.length
        contexts = zip(table["before"].to_numpy(), table["suffix"].to_numpy())
        padded = b"".join(
            before.rjust(left_bytes, b"\0") + suffix.ljust(right_bytes, b"\0")
            for before, suffix in contexts
        )
        return np.frombuffer(padded, np.uint32).reshape(len(table), -1)


def _split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from (
            batch.slice(start, _DOCUMENT_BATCH_SIZE)
            for start in range(0, len(batch), _DOCUMENT_BATCH_SIZE)
        )


def _rank_in_corpus_order(table: pa.Table) -> np.ndarray:
    """Dense-rank suffixes by document and position in Spark's sort order (null ids first). Duplicate rows tie."""
    keys = [
        table["doc_id"].fill_null(-(2**63)).to_numpy(),
        table["digest"].to_numpy(),
        table["position"].to_numpy(),
    ]
    order = np.lexsort(keys[::-1])
    rank = np.empty(len(order), np.int64)
    rank[order] = np.cumsum(flag_group_starts(*[key[order] for key in keys]))
    return rank


def _build_span_batches(
    table: pa.Table,
    rows: np.ndarray,
    start: np.ndarray,
    end: np.ndarray,
    is_later: bool,
    window_hashes: np.ndarray | None = None,
) -> list[pa.RecordBatch]:
    columns = {key: table[key].take(rows) for key in DOCUMENT_KEY}
    columns |= {
        "start": start.astype(np.int64),
        "end": end.astype(np.int64),
        "later": np.full(len(rows), is_later),
    }
    return pa.table(
        columns
        | {
            "window": (
                pa.nulls(len(rows), pa.int64())
                if window_hashes is None
                else window_hashes
            )
        }
    ).to_batches()
