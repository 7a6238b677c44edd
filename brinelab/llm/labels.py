"""Sampling of labelled documents for classifier training."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brinelab.llm.frames import pack_columns, text_bytes
from brinelab.operators.joins import lookup_join
from brinelab.operators.ranking import first_per_group


def held_out(num_folds: int = 5) -> Column:
    """Flag test-set documents: those whose id has a CRC-32 divisible by ``num_folds``. False for null ids."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % num_folds == 0, F.lit(False)
    )


@dataclass(frozen=True)
class SampleLimit:
    """Maximum document count and total text bytes of a training sample. Bounds memory use during training."""

    documents: int = 10_000
    text_bytes: int = 32 * 2**20


def labelled_sample(
    documents: DataFrame, labels: DataFrame, features: Column, limit: SampleLimit
) -> tuple[pa.ChunkedArray, np.ndarray]:
    """Return the ``features`` and 0/1 labels of a reproducible random sample of labelled texts.

    Texts are deduplicated and never truncated. ``labels`` has ``doc_id`` and ``label`` columns; rows with a null in
    either are ignored. Conflicting labels for the same id or text resolve to 1.
    """
    text_hash = F.xxhash64(text_bytes())
    labels_by_id = (
        labels.select("doc_id", F.col("label").cast("int")).dropna().groupBy("doc_id")
    )
    sizes = documents.select(
        "doc_id", text_hash.alias("draw"), F.length(text_bytes()).alias("size")
    )
    sampled_labels = (
        lookup_join(
            sizes, labels_by_id.agg(F.max("label").alias("label")), "doc_id", "inner"
        )
        .filter(F.col("size") <= limit.text_bytes)
        .groupBy("draw", "size")
        .agg(F.max("label").alias("label"))
        .orderBy("draw")
        .limit(limit.documents)
        .withColumn("bytes_so_far", F.sum("size").over(Window.orderBy("draw")))
        .filter(F.col("bytes_so_far") <= limit.text_bytes)
        .select("draw", "label")
        .toArrow()
    )
    sampled_hashes = F.broadcast(
        documents.sparkSession.createDataFrame(sampled_labels.select(["draw"]))
    )
    texts = pack_columns(documents, draw=text_hash).join(
        sampled_hashes, "draw", "left_semi"
    )
    sample = first_per_group(texts, ["draw"], ["row.doc_id"]).select("row.*")
    sample = (
        sample.select(text_hash.alias("draw"), features.alias("features"))
        .toArrow()
        .sort_by("draw")
    )
    return sample["features"], sampled_labels.sort_by("draw")["label"].to_numpy()


def sigmoid(log_odds: np.ndarray | float) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return np.exp(-np.logaddexp(0.0, -log_odds))
