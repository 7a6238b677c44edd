"""Connected components of an undirected graph."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brinelab.operators.joins import lookup_join
from brinelab.scratch import checkpoint

# Maximum number of edges to label in memory in a single task.
MAX_EDGES_PER_TASK = 500_000


def connected_components(
    edges: DataFrame, task_edges: int = MAX_EDGES_PER_TASK, seed: int = 0
) -> DataFrame:
    """Label each ``node`` in the edge list (``src``, ``dst``) with a ``component``, identified by a member node.

    While the graph is too large for one task, every node is merged into the neighbour with the lowest
    hash. Each pass removes a constant fraction of the nodes regardless of graph diameter (randomised
    contraction; Boegeholz, Brand and Todor, 2020).
    """
    edges = checkpoint(edges.select("src", "dst"))
    if edges.count() <= task_edges:
        return _label_partition_components(edges.withColumn("part", F.lit("remainder")))

    endpoints = F.array("src", "dst")
    candidates = edges.select(
        endpoints.alias("ends"), F.explode(endpoints).alias("node")
    )
    candidates = candidates.select("node", F.explode("ends").alias("leader"))
    min_by_hash = F.min(F.struct(F.xxhash64(F.lit(seed), "leader"), "leader"))
    leaders = checkpoint(
        candidates.groupBy("node").agg(min_by_hash["leader"].alias("leader"))
    )
    for endpoint in ("src", "dst"):
        edges = (
            lookup_join(edges, leaders.toDF(endpoint, "leader"), endpoint)
            .drop(endpoint)
            .withColumnRenamed("leader", endpoint)
        )
    return _propagate_component_labels(
        leaders, connected_components(_normalise_edges(edges), task_edges, seed + 1)
    )


def connected_components_by_part(
    edges: DataFrame, task_edges: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Compute connected components for edges partitioned by a ``part`` of bounded size, such as a map tile.

    Partitions are labelled in parallel, leaving only components that cross partition boundaries to be merged.
    """
    labels = checkpoint(_label_partition_components(edges))
    leaders = labels.groupBy("node").agg(F.min("component").alias("leader"))
    boundary_edges = labels.join(leaders, "node").selectExpr(
        "component AS src", "leader AS dst"
    )
    return _propagate_component_labels(
        leaders, connected_components(_normalise_edges(boundary_edges), task_edges)
    )


def _normalise_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.where("src != dst")
        .selectExpr("least(src, dst) AS src", "greatest(src, dst) AS dst")
        .distinct()
    )


def _propagate_component_labels(leaders: DataFrame, components: DataFrame) -> DataFrame:
    """Assign each node its leader's component. A leader with no remaining edges is its own component."""
    labelled = lookup_join(
        leaders, components.withColumnRenamed("node", "leader"), "leader"
    )
    return labelled.select("node", F.coalesce("component", "leader").alias("component"))


def _label_partition_components(edges: DataFrame) -> DataFrame:
    node_type = edges.schema["src"].dataType.simpleString()
    return edges.groupBy("part").applyInPandas(
        label_in_memory, f"node {node_type}, component {node_type}"
    )


def label_in_memory(edges: pd.DataFrame) -> pd.DataFrame:
    """Run union-find on one partition: link each unmerged edge's higher root to the lower, then compress paths."""
    codes, nodes = pd.factorize(pd.concat([edges["src"], edges["dst"]]), sort=True)
    endpoints = codes.reshape(2, -1)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return pd.DataFrame({"node": nodes, "component": nodes[roots]})
