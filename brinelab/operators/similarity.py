"""Sample similarity: within-run dissimilarity, drift between sequencing runs and near-duplicate detection."""

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brinelab.operators.abundance import (
    abundances,
    sum_packed_reads,
    aggregate_abundances_by_run,
)
from brinelab.operators.distribution import (
    build_comparison_tiles,
    split_into_blocks,
    task_count,
)
from brinelab.operators.joins import broadcast_if_small, lookup_join
from brinelab.operators.packing import pack, unpack
from brinelab.operators.projection import with_columns_evaluated_once
from brinelab.scratch import stored

# Samples per side of a comparison tile.
BLOCK_SAMPLES = 256
# Average number of LSH bucket entries that a task checks for collisions at a time.
_SHARD_BUCKETS = 1_000_000
# Samples in at least this many runs are joined separately. This only affects performance, not results.
_CONTROL_RUNS = 16


def bray_curtis_within_runs(
    counts: DataFrame, block_samples: int = BLOCK_SAMPLES
) -> DataFrame:
    """Compute the Bray-Curtis dissimilarity matrix of each sequencing run, as one row per sample pair.

    The output is quadratic in the number of samples per run. To scale, profiles are packed into tiles that are
    compared in memory, and the tiles of a large run are distributed across all tasks.
    """

    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run, left, right, diagonal in zip(*batch.columns):
                yield _compare_tile(run, left.values, right.values, diagonal.as_py())

    profiles = stored(aggregate_abundances_by_run(counts, packed=True), "run-profiles")
    pairs = build_comparison_tiles(profiles, "asv_table_ref", block_samples).mapInArrow(
        compare_tiles,
        "asv_table_ref string, one string, other string, shared_features bigint, bray_curtis double",
    )
    return pairs.selectExpr(
        "asv_table_ref",
        "least(one, other) AS sample_a",
        "greatest(one, other) AS sample_b",
        "shared_features",
        "bray_curtis",
    )


def resequencing_drift(counts: DataFrame) -> DataFrame:
    """For each resequenced sample, compare its profile in each run with its pooled reads from the other runs.

    ``drift`` is the total variation distance between the relative abundances: 0 for identical compositions,
    1 for no shared features. Drift in a control sample suggests a problem with the run.
    """
    profiles = stored(
        aggregate_abundances_by_run(counts, packed=True).withColumn(
            "reads", sum_packed_reads()
        ),
        "readings",
    )
    resequenced = profiles.groupBy("sample_id").agg(
        F.count("*").alias("runs"), F.sum("reads").alias("all_reads")
    )
    resequenced = broadcast_if_small(resequenced.where("runs > 1"))
    profiles = stored(
        lookup_join(profiles, resequenced, "sample_id", "inner"), "repeated-readings"
    )
    # Controls have many cells but few after pooling, so processing them separately lets the pooled side be broadcast.
    is_control = F.col("runs") >= _CONTROL_RUNS
    return _compute_drift(profiles.where(is_control)).union(
        _compute_drift(profiles.where(~is_control))
    )


def similar_samples(
    counts: DataFrame,
    min_jaccard: float = 0.8,
    min_features: int = 10,
    miss_rate: float = 0.001,
    block_samples: int = BLOCK_SAMPLES,
) -> DataFrame:
    """Find sample pairs whose feature sets have a Jaccard similarity of at least ``min_jaccard``.

    Identical sets are deduplicated before the search. MinHash LSH generates candidates that are verified exactly,
    so there are no false positives. A pair right at the threshold is missed with probability ``miss_rate``.
    """
    feature_sets = stored(
        abundances(counts, packed=True)
        .selectExpr("sample_id", "asv_id AS features")
        .where(F.size("features") >= min_features)
        .withColumn("set_key", F.unhex(F.md5(F.to_json("features")))),
        "feature-sets",
    )
    distinct_sets = feature_sets.groupBy("set_key").agg(
        F.first("features").alias("features"), F.count("*").alias("copies")
    )
    indexed_sets = stored(
        distinct_sets.withColumn("set_no", F.monotonically_increasing_id()),
        "distinct-sets",
    )
    distinct_sets = indexed_sets.drop("set_no")
    candidates = stored(
        _find_candidate_pairs(indexed_sets, min_jaccard, miss_rate, block_samples),
        "candidates",
    )
    candidate_keys = broadcast_if_small(
        candidates.select(
            F.explode(F.array("set_a", "set_b")).alias("set_key")
        ).distinct()
    )
    candidate_sets = lookup_join(distinct_sets, candidate_keys, "set_key", "left_semi")
    for side in "ab":
        candidates = lookup_join(
            candidates,
            candidate_sets.toDF(f"set_{side}", side, f"copies_{side}"),
            f"set_{side}",
        )
    near_matches = (
        with_columns_evaluated_once(
            candidates, {"shared": F.size(F.array_intersect("a", "b"))}
        )
        .selectExpr(
            "set_a",
            "set_b",
            "copies_b",
            "shared",
            "shared / (size(a) + size(b) - shared) AS jaccard",
        )
        .where(F.col("jaccard") >= min_jaccard)
    )
    exact_matches = distinct_sets.where("copies > 1").selectExpr(
        "set_key", "set_key", "copies", "size(features)", "1D"
    )
    return _expand_to_sample_pairs(
        near_matches.union(exact_matches),
        feature_sets.select("set_key", "sample_id"),
        block_samples,
    )


def choose_lsh_params(
    num_sets: int, min_jaccard: float, miss_rate: float
) -> tuple[int, int]:
    """Return the number of MinHash bands and the number of hashes per band.

    Random collisions grow quadratically with the number of sets, so larger inputs use more hashes per band.
    The number of bands is then chosen to satisfy ``miss_rate``.
    """
    if min_jaccard >= 1:
        return 1, 16
    target_hit_rate = max(num_sets, 1000) ** -0.15
    hashes_per_band = min(
        32, math.ceil(math.log(target_hit_rate) / math.log(min_jaccard))
    )
    return (
        math.ceil(math.log(miss_rate) / math.log1p(-(min_jaccard**hashes_per_band))),
        hashes_per_band,
    )


def _compute_drift(profiles: DataFrame) -> DataFrame:
    """Compare each packed profile with the leave-one-out pooled reads of its sample."""
    cells = unpack(profiles)
    pooled = broadcast_if_small(
        unpack(pack(cells, ["sample_id"])).withColumnRenamed("n", "all_n")
    )
    drift = F.expr(
        "greatest(1 - sum(least(n / reads, (all_n - n) / (all_reads - reads))), 0) AS drift"
    )
    joined = lookup_join(cells, pooled, ["sample_id", "asv_id"])
    return joined.groupBy("sample_id", "asv_table_ref", "runs", "reads").agg(drift)


def _find_candidate_pairs(
    feature_sets: DataFrame, min_jaccard: float, miss_rate: float, block_samples: int
) -> DataFrame:
    """Return distinct pairs (``set_a``, ``set_b``) that share an LSH bucket and whose size ratio meets ``min_jaccard``."""
    set_sizes = feature_sets.select(
        "set_no", "set_key", F.size("features").alias("size")
    )
    members = lookup_join(
        _find_shared_buckets(feature_sets, min_jaccard, miss_rate), set_sizes, "set_no"
    )
    members = stored(members.select("set_key", "size", "bucket"), "bucket-members")
    return (
        build_comparison_tiles(members, "bucket", block_samples)
        .select("diagonal", "right", F.explode("left").alias("a"))
        .select("diagonal", "a", F.explode("right").alias("b"))
        .where("NOT diagonal OR a.set_key < b.set_key")
        .where(
            F.expr("least(a.size, b.size) / greatest(a.size, b.size)") >= min_jaccard
        )
        .selectExpr(
            "least(a.set_key, b.set_key) AS set_a",
            "greatest(a.set_key, b.set_key) AS set_b",
        )
        .distinct()
    )


def _find_shared_buckets(
    feature_sets: DataFrame, min_jaccard: float, miss_rate: float
) -> DataFrame:
    """Return (``bucket``, ``set_no``) rows for LSH buckets that contain multiple sets.

    Most buckets contain one set, so entries are shuffled as arrays, sharded by bucket, and only collisions become rows.
    """
    num_sets = feature_sets.count()
    num_bands, hashes_per_band = choose_lsh_params(num_sets, min_jaccard, miss_rate)
    num_shards = math.ceil((num_sets or 1) * num_bands / _SHARD_BUCKETS)

    def hash_and_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            buckets = _hash_bands(batch["features"], num_bands, hashes_per_band).ravel()
            order = np.argsort(buckets % num_shards, kind="stable")
            shard_ids, starts = np.unique(
                buckets[order] % num_shards, return_index=True
            )
            offsets = np.append(starts, len(order)).astype(np.int32)
            members = {
                "bucket": buckets[order],
                "set_no": batch["set_no"].take(order // num_bands),
            }
            arrays = {
                name: pa.ListArray.from_arrays(offsets, column)
                for name, column in members.items()
            }
            yield pa.record_batch({"shard": shard_ids} | arrays)

    def find_collisions(shard: pa.Table) -> pa.Table:
        members = pa.table(
            {name: pc.list_flatten(shard[name]) for name in ("bucket", "set_no")}
        )
        return members.filter(
            pd.Index(members["bucket"].to_numpy()).duplicated(keep=False)
        )

    return (
        feature_sets.select("set_no", "features")
        .mapInArrow(
            hash_and_shard, "shard bigint, bucket array<bigint>, set_no array<bigint>"
        )
        .repartition(num_shards, "shard")
        .groupBy("shard")
        .applyInArrow(find_collisions, "bucket bigint, set_no bigint")
    )


def _expand_to_sample_pairs(
    matches: DataFrame, members: DataFrame, block_samples: int
) -> DataFrame:
    """Expand feature set matches into sample pairs, using tiles for sets shared by many samples."""
    blocks = split_into_blocks(members, "set_key", block_samples).select(
        "set_key", "block_no", "members.sample_id"
    )
    blocks_b = F.sequence(F.lit(0), F.ceil(F.col("copies_b") / block_samples) - 1)
    return (
        matches.join(blocks.toDF("set_a", "block_a", "left"), "set_a")
        .withColumn("block_b", F.explode(blocks_b))
        .join(blocks.toDF("set_b", "block_b", "right"), ["set_b", "block_b"])
        .repartition(
            task_count(matches.sparkSession), "set_a", "block_a", "set_b", "block_b"
        )
        .withColumn("one", F.explode("left"))
        .withColumn("other", F.explode("right"))
        .where("set_a != set_b OR one < other")
        .selectExpr(
            "least(one, other) AS sample_a",
            "greatest(one, other) AS sample_b",
            "bigint(shared) AS shared_features",
            "jaccard",
        )
    )


def _hash_bands(
    feature_sets: pa.ListArray, num_bands: int, hashes_per_band: int
) -> np.ndarray:
    """Compute an LSH bucket ID for each set and band by combining the band's MinHash values."""
    encoded = feature_sets.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy().astype(np.intp)
    starts = _list_offsets(feature_sets)[:-1]
    feature_hashes = encoded.dictionary.to_numpy(zero_copy_only=False)
    buckets = np.zeros((len(feature_sets), num_bands), np.uint64)
    for band in range(num_bands):
        for _ in range(hashes_per_band):
            # Rehash to get the next pseudorandom permutation of the features.
            feature_hashes = pd.util.hash_array(feature_hashes, categorize=False)
            buckets[:, band] = pd.util.hash_array(
                buckets[:, band] ^ np.minimum.reduceat(feature_hashes[codes], starts)
            )
    return buckets.view(np.int64)


def _compare_tile(
    run: pa.Scalar, left: pa.StructArray, right: pa.StructArray, diagonal: bool
) -> pa.RecordBatch:
    """Compute Bray-Curtis dissimilarity for all left-right profile pairs. Diagonal tiles emit each pair only once."""
    features, reads = [
        pa.concat_arrays([left.field(name), right.field(name)])
        for name in ("asv_id", "n")
    ]
    encoded = features.flatten().dictionary_encode()
    reads = reads.flatten().to_numpy()
    offsets = _list_offsets(features)
    codes = encoded.indices.to_numpy().astype(np.intp)
    depths = np.add.reduceat(reads, offsets[:-1])
    right_offset = offsets[len(left)]
    right_starts = offsets[len(left) : -1] - right_offset

    shared_reads, shared_features = np.zeros((2, len(left), len(right)), np.int64)
    for row, start, end in zip(range(len(left)), offsets, offsets[1:]):
        dense = np.zeros(len(encoded.dictionary), np.int64)
        dense[codes[start:end]] = reads[start:end]
        min_reads = np.minimum(dense[codes[right_offset:]], reads[right_offset:])
        shared_reads[row] = np.add.reduceat(min_reads, right_starts)
        shared_features[row] = np.add.reduceat(np.sign(min_reads), right_starts)
    totals = np.add.outer(depths[: len(left)], depths[len(left) :])

    rows, columns = np.indices(totals.shape).reshape(2, -1)
    left_ids = left.field("sample_id").take(rows)
    right_ids = right.field("sample_id").take(columns)
    pairs = pa.record_batch(
        {
            "asv_table_ref": pa.repeat(run, totals.size),
            "one": left_ids,
            "other": right_ids,
            "shared_features": shared_features.ravel(),
            "bray_curtis": ((totals - 2 * shared_reads) / totals).ravel(),
        }
    )
    return pairs.filter(pc.less(left_ids, right_ids)) if diagonal else pairs


def _list_offsets(list_array: pa.ListArray) -> np.ndarray:
    """Return the zero-based offset of each list in the flattened values, followed by the final end offset."""
    offsets = list_array.offsets.to_numpy()
    return offsets - offsets[0]
