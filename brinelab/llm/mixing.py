"""Mixing of sources to target weights by upsampling or downsampling whole documents.

If a source's target is 1.3 times its size, each document is included once, and a second time with probability 0.3.
Sampling is balanced with the cube method, so each source's word and document counts match their expected values
without the variance of independent sampling. Sizes are measured in words.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brinelab.llm.cube import draw_balanced_sample
from brinelab.llm.frames import pack_columns, unpack_columns
from brinelab.llm.words import WORD_PATTERN
from brinelab.operators.joins import broadcast_if_small, lookup_join
from brinelab.operators.ranking import with_row_number
from brinelab.scratch import checkpoint, stored


@dataclass(frozen=True)
class MixConfig:
    """Mix settings. ``budget`` is the mix size relative to the corpus; ``max_repeats`` caps the copies per document."""

    budget: float = 1.5
    max_repeats: int = 2
    seed: int = 0


def assign_cyclic_weights(documents: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Return a ``source`` and ``weight`` table, assigning ``weights`` round-robin in source name order, nulls last."""
    sources = with_row_number(
        checkpoint(documents.select("source").distinct()),
        [F.asc_nulls_last("source")],
        "place",
    )
    weight = F.get(
        F.lit([float(value) for value in weights]),
        ((F.col("place") - 1) % len(weights)).cast("int"),
    )
    return sources.select("source", weight.alias("weight"))


def plan_mix(
    documents: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Return the sampling plan, with one row per input row.

    The columns are ``doc_id``, ``source``, ``size``, ``source_size``, ``target``, ``copies`` and ``taken`` (the
    number of words sampled).

    Null is treated as a separate source. Sources with no words or no positive weight in ``weights`` are not sampled;
    multiple weights for one source are summed. Rows with the same id, source and text get the same copy count. Other
    columns are ignored. The plan is deterministic for the same rows and config.
    """
    sizes = _compute_document_sizes(documents)
    plan = _with_copy_counts(sizes, sizes, weights, config).withColumn(
        "taken", F.col("size") * F.col("copies")
    )
    return plan.select(
        "doc_id", "source", "size", "source_size", "target", "copies", "taken"
    )


def mix_documents(
    documents: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Return the input rows unchanged, each repeated according to its ``copies`` in ``plan_mix``."""
    df = pack_columns(documents, source=F.col("source"), unit=_sampling_unit_key())
    df = _with_copy_counts(df, _compute_document_sizes(documents), weights, config)
    return unpack_columns(
        df.select("row", F.explode(F.array_repeat(F.lit(0), "copies")))
    )


def allocate_source_targets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Add each source's ``target``, given its ``source_size`` and ``weight``.

    The budget is allocated in proportion to weight. Any excess over a source's capacity is redistributed among the
    others until no target exceeds capacity. Each iteration raises the words per unit of weight and collects a single
    row to the driver.
    """
    capacity = F.col("source_size") * config.max_repeats
    words_per_weight, prev_num_capped = 0.0, -1
    while True:
        is_capped = capacity < F.col("weight") * words_per_weight
        num_capped, remaining_budget, uncapped_weight = sources.agg(
            F.count_if(is_capped),
            config.budget * F.sum("source_size")
            - F.sum(F.when(is_capped, capacity).otherwise(0)),
            F.sum(F.when(~is_capped, F.col("weight").cast("decimal(38, 18)"))).cast(
                "double"
            ),
        ).first()
        if num_capped <= prev_num_capped or not uncapped_weight:
            return sources.withColumn(
                "target", F.least(capacity, F.col("weight") * words_per_weight)
            )
        words_per_weight = remaining_budget / uncapped_weight
        prev_num_capped = num_capped


def _sampling_unit_key() -> Column:
    return F.xxhash64("doc_id", "source", "text")


def _compute_document_sizes(documents: DataFrame) -> DataFrame:
    size = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD_PATTERN)).cast(
        "bigint"
    )
    return stored(
        documents.select(
            "doc_id", "source", _sampling_unit_key().alias("unit"), size.alias("size")
        ),
        "document-sizes",
    )


def _with_copy_counts(
    df: DataFrame, sizes: DataFrame, weights: DataFrame, config: MixConfig
) -> DataFrame:
    """Add the statistics of each row's ``source`` and the number of ``copies`` of its sampling ``unit``."""
    weights = (
        weights.filter("weight > 0")
        .groupBy("source")
        .agg(F.sum("weight").cast("double").alias("weight"))
    )
    sources = lookup_join(
        sizes.groupBy("source").agg(F.sum("size").alias("source_size")),
        weights,
        "source",
    )
    sources = allocate_source_targets(
        checkpoint(sources.fillna({"weight": 0.0})), config
    )
    sources = broadcast_if_small(
        sources.withColumn(
            "rate", F.expr("coalesce(try_divide(target, source_size), 0)")
        )
    )

    balancing_variables = (
        F.array(F.sum("size"), F.count("*")).cast("array<double>").alias("amounts")
    )
    units = lookup_join(
        sizes.groupBy("source", "unit").agg(balancing_variables), sources, "source"
    )
    units = units.withColumns(
        {"stratum": F.xxhash64("source"), "probability": F.expr("rate - floor(rate)")}
    )
    sampled_units = (
        draw_balanced_sample(units, config.seed)
        .select("unit", F.lit(1).alias("extra"))
        .distinct()
    )
    copies = (F.floor("rate") + F.coalesce("extra", F.lit(0))).cast("int")
    return lookup_join(
        lookup_join(df, sampled_units, "unit"), sources, "source"
    ).withColumn("copies", copies)
