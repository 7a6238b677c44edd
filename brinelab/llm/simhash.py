"""Near-duplicate detection using SimHash fingerprints and covering locality-sensitive hashing (Pagh, 2016).

Each bit mask in a covering family defines a hash table. For any two fingerprints within the Hamming radius, at least
one mask clears all differing bits. Only fingerprints that share a bucket are compared, with no false negatives.
"""

from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import chain, islice, repeat, tee

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brinelab.llm import words
from brinelab.llm.frames import (
    flag_group_starts,
    pack_columns,
    make_document_udf,
    text_bytes,
    unpack_columns,
    rebatch_by_group,
)
from brinelab.operators.components import connected_components, label_in_memory
from brinelab.operators.joins import broadcast_if_small, lookup_join
from brinelab.operators.ranking import first_per_group
from brinelab.scratch import checkpoint, stored

# Maximum bucket size for pairwise comparison. Larger buckets are split with additional masks.
BUCKET_SIZE = 1024

_SEED = 42
_SHINGLE_BATCH_SIZE = 2**16
_BUCKET_KEY = ["mask", "bits"]


def fingerprint(shingle_words: int = 3) -> Column:
    """Return the 64-bit SimHash of ``text``: a bit is set if it is set in the XXH64 of over half of the shingles.

    Shingles are ASCII case-insensitive and weighted by frequency. A text shorter than ``shingle_words`` is a single
    shingle, and a text with no words has fingerprint 0.
    """
    return make_document_udf(partial(_compute_fingerprint, shingle_words), "bigint")(
        text_bytes()
    )


def near_duplicate_groups(
    documents: DataFrame, shingle_words: int = 3, radius: int = 3
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each input row.

    Fingerprints within Hamming distance ``radius`` are linked, and each connected component is labelled with its
    smallest ``doc_id``. Rows with a null id are included; a component with only null ids has a null label.
    """
    fingerprints = stored(
        documents.select("doc_id", fingerprint(shingle_words).alias("fingerprint")),
        "fingerprints",
    )
    components = checkpoint(_cluster_fingerprints(fingerprints, "doc_id", radius))
    component_ids = components.groupBy("component").agg(
        F.min("first").alias("component_id")
    )
    return lookup_join(
        fingerprints,
        lookup_join(components, component_ids, "component").select(
            "fingerprint", "component_id"
        ),
        "fingerprint",
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, radius: int = 3
) -> DataFrame:
    """Keep exactly one unchanged row per near-duplicate group: the one with the smallest id, nulls last.

    Rows with the same id and text are deduplicated to one row, as are all texts with no words.
    """
    dedup_keys = {"id_hash": F.xxhash64("doc_id"), "text_hash": F.xxhash64("text")}
    rank = F.struct(
        F.isnull("doc_id").alias("unnamed"),
        "doc_id",
        *[key.alias(name) for name, key in dedup_keys.items()],
    )
    fingerprints = documents.select(
        rank.alias("rank"), fingerprint(shingle_words).alias("fingerprint")
    )
    groups = _cluster_fingerprints(
        stored(fingerprints, "fingerprints"), "rank", radius
    ).groupBy("component")
    representatives = groups.agg(F.min("first").alias("leader")).select(
        "leader.id_hash", "leader.text_hash"
    )
    deduplicated = first_per_group(
        pack_columns(documents, **dedup_keys), list(dedup_keys), ["row.doc_id"]
    )
    return unpack_columns(
        deduplicated.join(representatives, list(dedup_keys), "left_semi")
    )


def covering_masks(radius: int, base_mask: int = 0) -> list[int]:
    """Return 2^(radius+1) - 1 masks such that any ``radius`` bits outside ``base_mask`` are cleared by at least one.

    Each free bit is assigned a non-zero vector over GF(2) of length radius + 1, and mask v selects the bits whose
    vector is not orthogonal to v. For any ``radius`` vectors, some v is orthogonal to all of them. Unit vectors are
    assigned first, so every mask selects at least one additional bit as long as more than ``radius`` bits are free.
    """
    # Multiplicative hashing permutes the non-unit vectors, keeping the masks balanced when vectors outnumber bits.
    vectors = sorted(
        range(1, 2 ** (radius + 1)),
        key=lambda vector: (vector.bit_count() > 1, vector * 40503 % 65536),
    )
    free_bits = [bit for bit in range(64) if not base_mask >> bit & 1]
    vector_by_bit = {bit: vectors[i % len(vectors)] for i, bit in enumerate(free_bits)}
    masks = [
        sum(
            1 << bit
            for bit, bit_vector in vector_by_bit.items()
            if (bit_vector & vector).bit_count() % 2
        )
        for vector in vectors
    ]
    return sorted({((base_mask | mask) + 2**63) % 2**64 - 2**63 for mask in masks})


def build_similarity_edges(
    fingerprints: DataFrame, radius: int, bucket_size: int = BUCKET_SIZE
) -> DataFrame:
    """Return edges (``src``, ``dst``) with the same connectivity as all distinct fingerprint pairs within ``radius``.

    Fingerprints in an oversized bucket agree on the bits its mask selects, so covering the remaining bits splits the
    bucket while keeping every close pair together in at least one sub-bucket. Each level roughly halves the free bits.
    """
    if not 0 <= radius < bucket_size.bit_length():
        raise ValueError("Need radius >= 0 and 2 ** radius <= bucket_size")
    entries = fingerprints.select(
        "fingerprint", F.explode(F.lit(covering_masks(radius))).alias("mask")
    )
    candidate_dfs = []
    while True:
        entries = entries.selectExpr(
            "fingerprint", "CAST(mask AS bigint) AS mask", "fingerprint & mask AS bits"
        )
        oversized = broadcast_if_small(
            entries.groupBy(_BUCKET_KEY).count().where(F.col("count") > bucket_size)
        )
        candidate_dfs.append(entries.join(oversized, _BUCKET_KEY, "left_anti"))
        # Safe to collect: the radius bounds the number of masks per level, regardless of data size.
        masks = oversized.select("mask").distinct().toArrow()["mask"].to_pylist()
        if not masks:
            break
        refined_masks = pa.table(
            {"mask": masks, "finer": [covering_masks(radius, mask) for mask in masks]}
        )
        members = checkpoint(entries.join(oversized, _BUCKET_KEY, "left_semi"))
        members = members.join(
            F.broadcast(fingerprints.sparkSession.createDataFrame(refined_masks)),
            "mask",
        )
        entries = members.select(
            "fingerprint", F.explode("finer").alias("mask")
        ).distinct()
    buckets = (
        reduce(DataFrame.unionByName, candidate_dfs)
        .repartition(*_BUCKET_KEY)
        .sortWithinPartitions(*_BUCKET_KEY)
    )
    return buckets.mapInArrow(
        partial(_spanning_edges, radius), "src bigint, dst bigint"
    ).distinct()


def _cluster_fingerprints(
    fingerprints: DataFrame, rank_col: str, radius: int
) -> DataFrame:
    """Return each distinct fingerprint with its ``component`` and its minimum ``rank_col`` value as ``first``."""
    distinct = checkpoint(
        fingerprints.groupBy("fingerprint").agg(F.min(rank_col).alias("first"))
    )
    labels = connected_components(
        build_similarity_edges(distinct, radius)
    ).withColumnRenamed("node", "fingerprint")
    return distinct.join(labels, "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint")
    )


def _compute_fingerprint(shingle_words: int, text: bytes) -> int:
    word_iter = words.words(text.lower())
    first_shingle = list(islice(word_iter, shingle_words))
    shifted_iters = [
        islice(it, offset, None)
        for offset, it in enumerate(
            tee(chain(first_shingle, word_iter), len(first_shingle))
        )
    ]
    hashes = map(
        xxhash.xxh64_digest, map(b" ".join, zip(*shifted_iters)), repeat(_SEED)
    )
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    while batch := b"".join(islice(hashes, _SHINGLE_BATCH_SIZE)):
        bit_counts += (
            np.unpackbits(np.frombuffer(batch, np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.int32)
        )
        n_shingles += len(batch) // 8
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles).tobytes(), signed=True
    )


def _spanning_edges(
    radius: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compare fingerprints within each bucket and emit a spanning forest instead of all close pairs."""
    for table in rebatch_by_group(batches, _BUCKET_KEY):
        fingerprints = table["fingerprint"].to_numpy()
        bucket_ids = np.append(
            np.cumsum(
                flag_group_starts(*[table[key].to_numpy() for key in _BUCKET_KEY])
            ),
            0,
        )
        rows = np.arange(len(fingerprints))
        offset = 0
        pairs = []
        while len(rows):
            offset += 1
            rows = rows[bucket_ids[rows + offset] == bucket_ids[rows]]
            matched = rows[
                np.bitwise_count(
                    (fingerprints[rows] ^ fingerprints[rows + offset]).view(np.uint64)
                )
                <= radius
            ]
            pairs.append(
                np.column_stack([fingerprints[matched], fingerprints[matched + offset]])
            )
        forest = label_in_memory(
            pd.DataFrame(np.concatenate(pairs), columns=["src", "dst"])
        )
        forest = forest[forest["node"] != forest["component"]]
        yield pa.record_batch(
            {"src": forest["node"].to_numpy(), "dst": forest["component"].to_numpy()}
        )
