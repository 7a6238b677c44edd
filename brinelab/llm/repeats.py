"""Deduplicate repeated passages across a corpus using a sparse suffix array.

Suffixes are sampled only at minimisers (about one word in eighteen), and only those with a duplicated leading n-gram
are extracted, sorted and compared. The texts are shuffled once. To handle skew, a passage that occurs in millions of
documents is sorted in blocks of bounded size, and only each block's first occurrence is compared across blocks.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brinelab.llm import words
from brinelab.llm.frames import SPANS_TYPE, make_document_udf, setting, text_bytes
from brinelab.llm.suffixes import (
    ANCHOR_SCHEMA,
    DOCUMENT_KEY,
    MATCH_SCHEMA,
    SUFFIX_SCHEMA,
    SparseSuffixes,
)
from brinelab.operators.joins import lookup_join
from brinelab.operators.projection import with_columns_evaluated_once
from brinelab.scratch import stored

# Target number of suffixes with the same leading n-gram to sort per block.
BLOCK_SIZE = 512

_RESULT_SCHEMA = f"struct<n_words: bigint, n_repeated: bigint, n_removed: bigint, removed_spans: {SPANS_TYPE}, clean_text: binary>"


def remove_repeated_passages(
    documents: DataFrame, min_words: int = 50, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Find every repeated sequence of ``min_words`` words and remove all but its first occurrence.

    Words are matched exactly by hash, ignoring whitespace. Occurrences are ordered by integer ``doc_id`` (nulls
    first), then by text hash if different texts share an id, then by position. Rows with the same id and text are
    treated as one document and all receive the same result.

    Returns one row per input row, with only these columns: ``doc_id``; ``n_words``; ``n_repeated``, the number of
    words in any occurrence; ``n_removed`` and ``removed_spans``, the word count and half-open word ranges of later
    occurrences; and ``clean_text``, which is empty for a null text.
    """
    if min_words < 1:
        raise ValueError("min_words must be positive")
    suffix_array = SparseSuffixes(min_words, head_words=max(1, min_words // 3))
    texts = documents.select(
        F.col("doc_id").cast("bigint"),
        F.xxhash64("text").alias("digest"),
        text_bytes().alias("text"),
    )
    anchors = stored(texts.mapInArrow(suffix_array.anchors, ANCHOR_SCHEMA), "anchors")
    # Clean up this step's shuffle files before the texts are shuffled.
    with setting(
        documents.sparkSession,
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled",
        True,
    ):
        anchors = stored(_find_shared_anchors(anchors, block_size), "shared-anchors")
    matches = (
        lookup_join(texts, anchors, DOCUMENT_KEY, "inner")
        .mapInArrow(suffix_array.suffixes, SUFFIX_SCHEMA)
        .withColumn("block", F.pmod(F.xxhash64(*DOCUMENT_KEY, "position"), "blocks"))
        .repartition("head", "block")
        .sortWithinPartitions("head", "block", "suffix")
        .mapInArrow(suffix_array.matches, MATCH_SCHEMA)
    )
    spans = (
        _resolve_cross_block_matches(matches)
        .groupBy(DOCUMENT_KEY)
        .agg(
            F.collect_list(
                F.array("start", "end", F.col("later").cast("bigint"))
            ).alias("spans")
        )
    )
    result = make_document_udf(_remove_repeated_spans, _RESULT_SCHEMA)(
        "text", F.flatten("spans")
    )
    result_df = with_columns_evaluated_once(
        lookup_join(texts, spans, DOCUMENT_KEY), {"result": result}
    )
    return result_df.select("doc_id", "result.*").withColumn(
        "clean_text", F.col("clean_text").cast("string")
    )


def _find_shared_anchors(anchors: DataFrame, block_size: int) -> DataFrame:
    """Collect each document's ``anchors`` with a duplicated head, along with the number of ``blocks`` per head."""
    heads = anchors.groupBy("head").count().filter("count > 1")
    heads = heads.select("head", F.ceil(F.col("count") / block_size).alias("blocks"))
    anchor = F.struct("head", "position", "first", "last", "blocks")
    return (
        lookup_join(anchors, heads, "head", "inner")
        .groupBy(DOCUMENT_KEY)
        .agg(F.collect_set(anchor).alias("anchors"))
    )


def _resolve_cross_block_matches(matches: DataFrame) -> DataFrame:
    """Compare each window's first occurrences (one row per block) across blocks. Resolved spans pass through."""
    is_unresolved = F.isnotnull("window")
    location = F.struct(*DOCUMENT_KEY, "start")
    window_spec = Window.partitionBy(
        is_unresolved, F.coalesce("window", F.xxhash64(location))
    )
    return (
        matches.withColumns(
            {
                "earliest": F.min(location).over(window_spec),
                "latest": F.max(location).over(window_spec),
            }
        )
        .filter(~is_unresolved | (F.col("earliest") < F.col("latest")))
        .withColumn(
            "later",
            F.when(is_unresolved, F.col("earliest") < location).otherwise(
                F.col("later")
            ),
        )
    )


def _remove_repeated_spans(text: bytes, flat_spans: list[int] | None) -> tuple:
    starts, ends, later_flags = ((flat_spans or [])[offset::3] for offset in range(3))
    repeated = words.merge_spans(zip(starts, ends))
    removed = words.merge_spans(
        (start, end)
        for start, end, is_later in zip(starts, ends, later_flags)
        if is_later
    )
    bounds = words.word_bounds(text)
    counts = len(bounds), words.total_length(repeated), words.total_length(removed)
    return *counts, removed, words.remove_spans(text, bounds, removed)
