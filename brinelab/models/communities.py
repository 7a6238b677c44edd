"""Community types: k-means over the sparse Hellinger profiles of all samples."""

import math

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brinelab.models.vectors import sparse_vector
from brinelab.operators.ecology import distances_to_centre, profiles
from brinelab.operators.joins import broadcast_if_small, lookup_join
from brinelab.operators.packing import pack, unpack
from brinelab.operators.projection import with_columns_evaluated_once
from brinelab.operators.ranking import assign_compact_ids
from brinelab.scratch import checkpoint, stored

_NUMBERING_BLOCKS = 16
_PROFILES_PER_PARTITION = 100_000
_MIN_PARTITIONS = 8


def cluster_communities(
    abundance: DataFrame, num_clusters: int = 6, seed: int = 0
) -> DataFrame:
    """Return each sample's ``asv_count``, 1-based ``cluster_no`` and ``distance`` to its cluster centroid.

    Samples with identical profiles are clustered as one weighted point. Every feature has its own dimension, so
    the centroids, which are broadcast to every task, take 8 bytes per cluster and feature.
    Samples are shuffled as packed counts, which compress far better than the weights derived from them.
    """
    packed, vector_size = _pack_profiles(abundance)
    points = packed.groupBy("profile_key").agg(
        F.first("asv_id").alias("asv_id"),
        F.first("n").alias("n"),
        F.count("*").alias("copies"),
    )
    # Materialise the points so they don't inherit the groupBy's partitioning, which depends on the session config.
    points = stored(points, "points")
    assignments = _fill_empty_clusters(
        checkpoint(_run_k_means(points, vector_size, num_clusters, seed)), num_clusters
    )
    members = stored(
        lookup_join(packed, assignments, "profile_key").drop("profile_key"),
        "cluster-members",
    )
    distances = distances_to_centre(unpack(profiles(members).drop("n")), "cluster_no")
    return distances.select(
        "sample_id", "asv_count", "cluster_no", F.round("distance", 6).alias("distance")
    )


def _pack_profiles(abundance: DataFrame) -> tuple[DataFrame, int]:
    """Return the packed samples, with feature indices and a ``profile_key`` hash, and the vector size."""
    samples = stored(pack(abundance, ["sample_id"]), "abundances")
    features = unpack(samples.select("asv_id")).distinct()
    features = broadcast_if_small(
        assign_compact_ids(features, "asv_id", _NUMBERING_BLOCKS, "feature_no")
    )
    vector_size = features.agg(F.zeroifnull(F.max("feature_no"))).first()[0] + 1
    indexed = lookup_join(unpack(samples), features, "asv_id").selectExpr(
        "sample_id", "int(feature_no) AS asv_id", "n"
    )
    keyed = _with_sparse_entries(pack(indexed, ["sample_id"])).withColumn(
        "profile_key", F.xxhash64("entries")
    )
    return stored(keyed.drop("entries"), "profiles"), vector_size


def _with_sparse_entries(packed: DataFrame) -> DataFrame:
    """Add the profile as sorted ``entries`` of ``dimension`` and ``weight``."""
    entries = F.arrays_zip("asv_id", "weight").cast(
        "array<struct<dimension: int, weight: double>>"
    )
    return with_columns_evaluated_once(profiles(packed), {"entries": entries}).drop(
        "weight"
    )


def _run_k_means(
    points: DataFrame, vector_size: int, num_clusters: int, seed: int
) -> DataFrame:
    """Assign a ``cluster_no`` to each ``profile_key``. With too few points to train on, all go to cluster 1."""
    num_points = points.count()
    if num_points <= num_clusters:
        return points.selectExpr("profile_key", "1 AS cluster_no")
    # Initial centroids are sampled by row position, so partition and sort by content to keep them deterministic.
    num_partitions = max(
        _MIN_PARTITIONS, math.ceil(num_points / _PROFILES_PER_PARTITION)
    )
    repartitioned = points.repartition(
        num_partitions, "profile_key"
    ).sortWithinPartitions("profile_key")
    vector = sparse_vector(vector_size, "entries").alias("features")
    vectors = checkpoint(
        _with_sparse_entries(repartitioned).select("profile_key", "copies", vector)
    )
    # The default k-means|| initialisation favours outliers, which remain singleton clusters on sparse profiles.
    model = KMeans(
        k=num_clusters,
        initMode="random",
        weightCol="copies",
        seed=seed,
        maxIter=50,
        tol=0.002,
    ).fit(vectors)
    return model.transform(vectors).selectExpr(
        "profile_key", "prediction + 1 AS cluster_no"
    )


def _fill_empty_clusters(assignments: DataFrame, num_clusters: int) -> DataFrame:
    """Reassign one profile to each empty cluster, taking it from a cluster that has several."""
    while True:
        key_ranges = (
            assignments.groupBy("cluster_no")
            .agg(F.min("profile_key"), F.max("profile_key"))
            .collect()
        )
        empty_clusters = set(range(1, num_clusters + 1)) - {
            cluster_no for cluster_no, _, _ in key_ranges
        }
        movable_keys = [
            max_key for _, min_key, max_key in key_ranges if min_key != max_key
        ]
        if not empty_clusters or not movable_keys:
            return assignments
        reassigned = F.when(
            F.col("profile_key") == max(movable_keys), min(empty_clusters)
        ).otherwise(F.col("cluster_no"))
        assignments = assignments.withColumn("cluster_no", reassigned)
