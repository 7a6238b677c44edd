"""Quality rules that need no labels, with built-in functions only.

Two fixed rules reject texts that are too short or too repetitive. The rest are held against their own language and
source: a document is an outlier if its statistics, taken together, are far from those of the bulk of its peers.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brinelab.llm import mcd
from brinelab.llm.words import WORD_PATTERN
from brinelab.operators.joins import broadcast_if_small, lookup_join
from brinelab.operators.projection import with_columns_evaluated_once
from brinelab.scratch import stored

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
)

_REPEAT_WINDOW = 5

# Each statistic on a scale where it is about normal, and the difference on that scale that is too small to matter.
_TRANSFORMS = {
    "ln(n_words)": 1.0,
    "ln(word_chars / n_words)": 0.05,
    "sqrt(n_symbols / word_chars)": 0.04,
    "sqrt(n_capitals / word_chars)": 0.05,
    "sqrt(n_dup_lines / n_lines)": 0.12,
    "sqrt(n_repeat_words / n_words)": 0.12,
}


def text_statistics(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``lang``, ``source`` and these counts of each whole text, all 0 for null and empty texts.

    ``n_words`` and ``word_chars``: words and their characters. ``n_symbols``: the characters ``#*$%&|<>``.
    ``n_capitals``: A-Z. ``n_lines``: lines with a word. ``n_dup_lines``: those equal to an earlier line.
    ``n_repeat_words``: words in runs of five that occur more than once, the first time included.
    """
    rows = documents.select(
        "doc_id", "lang", "source", F.coalesce("text", F.lit("")).alias("text")
    )
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(WORD_PATTERN))
    rows = with_columns_evaluated_once(
        rows,
        {"words": F.regexp_extract_all("text", F.lit(WORD_PATTERN), 0), "lines": lines},
    )
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.concat_ws("", "words")),
        "n_symbols": F.regexp_count("text", F.lit("[#*$%&|<>]")),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": _count_repeated_words(F.col("words")),
        "n_lines": F.size("lines"),
        "n_capitals": F.regexp_count("text", F.lit("[A-Z]")),
    }
    return rows.select(
        "doc_id",
        "lang",
        "source",
        *[counts[name].cast("bigint").alias(name) for name in STATISTICS],
    )


def evaluate_quality(
    documents: DataFrame, level: float = 0.9999, min_peers: int = 30
) -> DataFrame:
    """The statistics of every input row with ``base_failed``, its robust ``distance`` and whether it is ``kept``.

    Peers are the documents of the same language and source that pass the fixed rules; null is a language or source
    of its own, and repeated rows all count. Sources with fewer than ``min_peers`` are pooled within their language.
    If those are too few as well, ``distance`` is null and the fixed rules alone decide. ``level`` is the share of
    normally distributed peers that would be kept. Other input columns are ignored.
    """
    failed = F.expr(
        f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    )
    rows = stored(text_statistics(documents), "text-statistics").withColumn(
        "base_failed", failed
    )
    # Multiples of 1/64 add up exactly, so the estimates do not depend on how the rows are partitioned.
    vector = F.array(
        *[
            F.expr(f"rint({scale} / {unit}D * 64) / 64")
            for scale, unit in _TRANSFORMS.items()
        ]
    )
    rows = lookup_join(
        rows, _assign_peer_groups(rows, min_peers), ["lang", "source", "base_failed"]
    )
    rows = rows.withColumn("x", F.when(F.isnotnull("group"), vector))

    size = len(_TRANSFORMS)
    vectors = stored(
        rows.select("group", "x").filter(F.isnotnull("group")), "statistic-vectors"
    )
    rows = lookup_join(rows, mcd.fit_robust_covariance(vectors, size), "group")
    rows = rows.withColumn("distance", F.sqrt(mcd.squared_distance(size)))
    outlier = F.coalesce(
        F.col("distance") > mcd.chi_square_quantile(level, size) ** 0.5, F.lit(False)
    )
    kept = ~F.col("base_failed") & ~outlier
    return rows.select(
        "doc_id",
        "lang",
        "source",
        *STATISTICS,
        "base_failed",
        "distance",
        kept.alias("kept"),
    )


def _assign_peer_groups(rows: DataFrame, min_peers: int) -> DataFrame:
    """The ``group`` of each language and source that has enough peers."""
    sources = (
        rows.filter("NOT base_failed").groupBy("lang", "source", "base_failed").count()
    )
    name = F.when(
        F.col("count") >= min_peers,
        F.to_json(F.struct("lang", "source", F.lit(True).alias("own"))),
    )
    sources = sources.withColumn(
        "group", F.xxhash64(name.otherwise(F.to_json(F.struct("lang"))))
    )
    large = (
        sources.groupBy("group")
        .agg(F.sum("count").alias("peers"))
        .filter(F.col("peers") >= min_peers)
    )
    return broadcast_if_small(
        lookup_join(sources, large.select("group"), "group", "inner").drop("count")
    )


def _count_repeated_words(words: Column) -> Column:
    """Most texts repeat no window, which their hashes prove; only the others have their windows sorted."""
    starts = F.sequence(F.lit(1), F.size(words) - _REPEAT_WINDOW + 1)
    hashes = F.transform(
        starts, lambda start: F.xxhash64(F.slice(words, start, _REPEAT_WINDOW))
    )

    def window_at(start: Column) -> Column:
        return F.struct(
            F.concat_ws(" ", F.slice(words, start, _REPEAT_WINDOW)).alias("text"),
            start.alias("start"),
        )

    # A one-element array binds the sorted windows to a variable, so that they are sorted once.
    covered = F.transform(
        F.array(F.sort_array(F.transform(starts, window_at))), _count_covered_words
    )[0]
    return (
        F.when(F.size(words) <= _REPEAT_WINDOW, 0)
        .when(F.size(F.array_distinct(hashes)) == F.size(words) - _REPEAT_WINDOW + 1, 0)
        .otherwise(covered)
    )


def _count_covered_words(windows: Column) -> Column:
    """The number of words inside the sorted windows that equal a neighbour."""

    def has_twin(window: Column, place: Column) -> Column:
        return window["text"].isin(
            F.get(windows, place - 1)["text"], F.get(windows, place + 1)["text"]
        )

    def add(state: Column, start: Column) -> Column:
        new_words = F.least(start - state["last"], F.lit(_REPEAT_WINDOW))
        return F.struct(
            (state["total"] + new_words).alias("total"), start.alias("last")
        )

    nothing = F.struct(F.lit(0).alias("total"), F.lit(-_REPEAT_WINDOW).alias("last"))
    return F.aggregate(
        F.sort_array(F.filter(windows, has_twin)["start"]), nothing, add
    )["total"]
