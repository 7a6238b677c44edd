"""Detect and remove benchmark contamination in training documents.

Texts are compared as words made of digits, letters and non-ASCII characters, ignoring ASCII case. Benchmark items
are compiled into a suffix automaton that scans each document within its partition, without a shuffle.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brinelab.llm import words
from brinelab.llm.automaton import SuffixAutomaton
from brinelab.llm.frames import (
    SPANS_TYPE,
    pack_columns,
    make_document_udf,
    text_bytes,
    unpack_columns,
)
from brinelab.operators.joins import lookup_join
from brinelab.operators.projection import with_columns_evaluated_once
from brinelab.scratch import scratch_path, stored

_WORD_CHARACTER = r"[0-9A-Za-z]|[^\x00-\x7F]"
_HITS_SCHEMA = f"struct<spans: {SPANS_TYPE}, item_ids: array<string>>"
_CONTAMINATION_SCHEMA = f"struct<n_words: bigint, n_hit: bigint, item_ids: array<string>, spans: {SPANS_TYPE}, rest: binary>"


@dataclass(frozen=True)
class MatchLimits:
    """Contamination thresholds: a shared n-gram must have ``length`` words or cover ``coverage`` of the item.

    ``automaton_words`` caps the size of each automaton built and sent to the tasks, at about 0.7 kB per word. A larger
    benchmark is still matched in full, with one extra pass over the documents per additional automaton.
    """

    length: int = 10
    coverage: float = 1.0
    automaton_words: int = 300_000

    def __post_init__(self):
        if not (0 < self.length <= self.automaton_words and 0 < self.coverage <= 1):
            raise ValueError("Need 0 < length <= automaton_words and 0 < coverage <= 1")

    def window(self, n_item_words: int) -> int:
        """Return the minimum match length that counts as contamination for an item with this many words."""
        return min(
            self.length, max(1, math.ceil(round(self.coverage * n_item_words, 9)))
        )


def find_contamination(
    documents_df: DataFrame, items_df: DataFrame, limits: MatchLimits = MatchLimits()
) -> DataFrame:
    """Annotate each document with its overlap with the benchmark ``items_df`` (``item_id``, ``text``).

    Adds ``n_words``; ``n_hit``, the number of contaminated words; ``spans``, their half-open word ranges;
    ``item_ids``, sorted as strings; and ``clean_text``, the text with the spans removed. Duplicate rows are
    preserved, and null text stays null. Items with no words match nothing, items sharing an id count as one, and
    items with a null id are matched but omitted from ``item_ids``.
    """
    scanned_df, _ = _scan_documents(documents_df, items_df, limits)
    return unpack_columns(
        scanned_df, "n_words", "n_hit", "item_ids", "spans", "clean_text"
    )


def decontaminate(
    documents_df: DataFrame, items_df: DataFrame, limits: MatchLimits = MatchLimits()
) -> DataFrame:
    """Remove contaminated spans from ``text`` and update ``n_chars`` if present, keeping the same columns.

    Fully contaminated documents are dropped, and clean rows are unchanged. New matches formed by removing a span
    are removed too; with multiple automata, this requires rescanning the modified rows.
    """
    cleaned_row = F.col("row").withField("text", F.col("clean_text"))
    if "n_chars" in documents_df.columns:
        cleaned_row = cleaned_row.withField(
            "n_chars",
            F.length("clean_text").cast(documents_df.schema["n_chars"].dataType),
        )
    scanned_df, is_single_pass = _scan_documents(documents_df, items_df, limits)
    retained_df = scanned_df.filter(
        (F.col("n_hit") == 0) | F.col("clean_text").rlike(_WORD_CHARACTER)
    )
    retained_df = retained_df.select(
        F.when(F.col("n_hit") > 0, cleaned_row).otherwise(F.col("row")).alias("row"),
        "n_hit",
    )
    if is_single_pass:
        return unpack_columns(retained_df)
    retained_df = stored(retained_df, "decontaminated")
    unchanged_df = unpack_columns(retained_df.filter("n_hit = 0"))
    modified_df = stored(unpack_columns(retained_df.filter("n_hit > 0")), "shortened")
    return (
        unchanged_df
        if modified_df.isEmpty()
        else unchanged_df.union(decontaminate(modified_df, items_df, limits))
    )


def _scan_documents(
    documents_df: DataFrame, items_df: DataFrame, limits: MatchLimits
) -> tuple[DataFrame, bool]:
    """Return each ``row`` with its scan results, and whether all items fit in a single automaton."""
    automata = _build_automata(items_df, limits)
    scan_udf = make_document_udf(
        partial(_scan_text, next(automata)), _CONTAMINATION_SCHEMA
    )
    df = _with_additional_hits(pack_columns(documents_df), automata)
    is_single_pass = "further_hits" not in df.columns
    further_hits = (
        F.lit(None).cast(f"array<{_HITS_SCHEMA}>")
        if is_single_pass
        else F.col("further_hits")
    )
    df = with_columns_evaluated_once(
        df, {"found": scan_udf(text_bytes("row.text"), further_hits)}
    ).select("row", "found.*")
    return (
        df.withColumn(
            "clean_text", F.coalesce(F.col("rest").cast("string"), "row.text")
        ),
        is_single_pass,
    )


def _build_automata(
    items_df: DataFrame, limits: MatchLimits
) -> Iterator[SuffixAutomaton]:
    """Yield at least one automaton. Oversized items are split into overlapping chunks so no window is lost."""
    chunks, n_words = [], 0
    for item_id, text in items_df.select(
        F.col("item_id").cast("string"), text_bytes()
    ).toLocalIterator():
        item_words = list(words.words(words.normalise_text(bytes(text))))
        window_size = limits.window(len(item_words))
        for start in range(
            0,
            len(item_words) - window_size + 1,
            limits.automaton_words - window_size + 1,
        ):
            chunk = item_words[start : start + limits.automaton_words]
            if n_words + len(chunk) > limits.automaton_words:
                yield SuffixAutomaton(chunks)
                chunks, n_words = [], 0
            chunks.append((item_id, chunk, window_size))
            n_words += len(chunk)
    yield SuffixAutomaton(chunks)


def _with_additional_hits(
    df: DataFrame, automata: Iterator[SuffixAutomaton]
) -> DataFrame:
    """Add the remaining automata's matches as ``further_hits``, if any remain. Only hits are stored between passes."""
    spark = df.sparkSession
    text = text_bytes("row.text")
    paths = []
    keyed_df = df.withColumn("digest", F.md5(text))
    for automaton in automata:
        hits_df = with_columns_evaluated_once(
            keyed_df,
            {
                "hits": make_document_udf(partial(_find_hits, automaton), _HITS_SCHEMA)(
                    text
                )
            },
        )
        paths.append(scratch_path(spark, "benchmark-hits"))
        hits_df.filter("size(hits.spans) > 0").select("digest", "hits").write.parquet(
            paths[-1]
        )
    if not paths:
        return df
    hits_by_digest_df = (
        spark.read.parquet(*paths)
        .groupBy("digest")
        .agg(F.collect_set("hits").alias("further_hits"))
    )
    return lookup_join(keyed_df, hits_by_digest_df, "digest")


def _find_hits(automaton: SuffixAutomaton, text: bytes) -> tuple:
    _, spans, item_ids = automaton.scan(words.words(words.normalise_text(text)))
    return spans, sorted(item_ids - {None})


def _scan_text(
    automaton: SuffixAutomaton, text: bytes, further_hits: list[dict] | None
) -> tuple:
    n_words, spans, item_ids = automaton.scan(words.words(words.normalise_text(text)))
    for hits in further_hits or ():
        spans = words.merge_spans(
            [*spans, *[(span["start"], span["end"]) for span in hits["spans"]]]
        )
        item_ids.update(hits["item_ids"])
    clean_text = _remove_contaminated_spans(automaton, text, spans) if spans else None
    return (
        n_words,
        words.total_length(spans),
        sorted(item_ids - {None}),
        spans,
        clean_text,
    )


def _remove_contaminated_spans(
    automaton: SuffixAutomaton, text: bytes, spans: list[words.Span]
) -> bytes:
    """Remove the spans, then remove any new matches for this automaton that form across the gaps."""
    text = words.remove_spans(
        text, words.word_bounds(words.normalise_text(text)), spans
    )
    residual_spans = words.merge_spans(
        automaton.erase(words.words(words.normalise_text(text)))
    )
    return (
        words.remove_spans(
            text, words.word_bounds(words.normalise_text(text)), residual_spans
        )
        if residual_spans
        else text
    )
