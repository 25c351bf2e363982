"""Connected components of a graph with `bigint` nodes, given as an edge list (`a`, `b`)."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rainshed.llm.frames import skew_join_groups
from rainshed.sources.storage import stage

EDGE_SCHEMA = "a bigint, b bigint"
# Once the graph has shrunk to this many edges (4 MB), solve it in a single task to avoid further shuffles.
MAX_EDGES_PER_TASK = 250_000


def connected_components(
    edges: DataFrame, task_links: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Return each `node` in the edge list with its `root`, an arbitrary representative of its component.

    Uses randomised graph contraction. Each iteration maps every node to the node with the smallest hash among
    itself and its neighbours, using a new seed, and relabels the edges. This shrinks any graph, including long
    chains, by a constant factor in expectation. The mappings are then applied in reverse to propagate the roots
    to the original nodes. Every iteration is materialised in the shared staging directory.
    """
    edges, mappings = stage(edges, "links"), []
    while edges.count() > task_links:
        mappings.append(stage(_min_hash_neighbours(edges, seed=len(mappings)), "moves"))
        edges = stage(_contract_edges(edges, mappings[-1]), "links")
    roots = (
        edges.coalesce(1)
        .mapInArrow(_resolve_components_locally, EDGE_SCHEMA)
        .toDF("node", "root")
    )
    for mapping in reversed(mappings):
        target_counts = mapping.groupBy("place").agg(F.count("*").alias("n_rows"))
        target_roots = stage(
            target_counts.join(roots.toDF("place", "root"), "place"), "roots"
        )
        joined = skew_join_groups(
            mapping.select("node", "place"), target_roots, "place", spread_by="node"
        )
        roots = joined.select("node", F.coalesce("root", "place").alias("root"))
    return stage(roots, "roots")


def _min_hash_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    def hash_node(node: str) -> Column:
        return F.xxhash64(F.lit(seed), node)

    min_endpoint = F.when(hash_node("a") < hash_node("b"), F.col("a")).otherwise(
        F.col("b")
    )
    endpoints = edges.select(
        F.explode(F.array("a", "b")).alias("node"), min_endpoint.alias("place")
    )
    return endpoints.groupBy("node").agg(
        F.min_by("place", hash_node("place")).alias("place"),
        F.count("*").alias("n_rows"),
    )


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    def relabel_and_swap(pairs: DataFrame) -> DataFrame:
        return skew_join_groups(
            pairs.toDF("node", "other"), mapping, "node", spread_by="other"
        ).select("other", "place")

    pairs = relabel_and_swap(stage(relabel_and_swap(edges), "links")).filter(
        "other != place"
    )
    return pairs.select(
        F.least("other", "place").alias("a"), F.greatest("other", "place").alias("b")
    ).distinct()


def _resolve_components_locally(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if batches := list(batches):
        edges = pa.Table.from_batches(batches)
        yield pa.record_batch(
            to_star_edges(edges["a"].to_numpy(), edges["b"].to_numpy()),
            names=["a", "b"],
        )


def to_star_edges(a: np.ndarray, b: np.ndarray) -> list[np.ndarray]:
    """Reduce an edge list to one star per component, pairing each node with the smallest node in its component."""
    nodes, endpoints = np.unique(np.stack([a, b]), return_inverse=True)
    parent = np.arange(len(nodes))
    endpoints = endpoints.reshape(2, -1)
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return [nodes, nodes[parent]]
