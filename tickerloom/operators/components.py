"""Connected components using alternating large-star and small-star contractions.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
iterations is logarithmic in the longest path length, and the edge count never increases.
"""

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, least, posexplode, when

from tickerloom.operators.joins import join_skewed
from tickerloom.sources.scratch import materialize

_BATCHES_PER_CONTRACTION = 100


def find_component_roots(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct nodes of an edge list and the minimum node ID in each one's component."""
    nodes, endpoint_indices = np.unique(np.concatenate([src, dst]), return_inverse=True)
    a, b = np.split(endpoint_indices, 2)
    parent = np.arange(len(nodes))
    while (a != b).any():
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        while (parent != parent[parent]).any():
            parent = parent[parent]
        a, b = parent[a], parent[b]
    return nodes, nodes[parent]


def _contract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract bounded chunks of edges into stars, as a map-side combiner to reduce iterations."""
    for edges in map(pa.Table.from_batches, batched(batches, _BATCHES_PER_CONTRACTION)):
        nodes, roots = find_component_roots(
            edges["node"].to_numpy(), edges["root"].to_numpy()
        )
        is_non_root = nodes != roots
        yield pa.record_batch({"node": nodes[is_non_root], "root": roots[is_non_root]})


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    min_neighbours = edges.groupBy("node").agg(
        least("node", F.min("root")).alias("lowest")
    )
    return join_skewed(edges, min_neighbours, ["node"])


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    reversed_edges = edges.select(col("root").alias("node"), col("node").alias("root"))
    return (
        _with_min_neighbour(edges.unionByName(reversed_edges))
        .filter(col("root") > col("node"))
        .select(col("root").alias("node"), col("lowest").alias("root"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them."""
    relinked_node = when(col("root") == col("lowest"), col("node")).otherwise(
        col("root")
    )
    return (
        _with_min_neighbour(edges)
        .select(relinked_node.alias("node"), col("lowest").alias("root"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has degree 1."""
    endpoints = edges.select(posexplode(array("node", "root")).alias("end", "id"))
    degrees = endpoints.groupBy("id").agg(
        F.min("end").alias("first_end"), count("*").alias("edges")
    )
    return degrees.filter((col("first_end") == 0) & (col("edges") > 1)).isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the minimum node ID in its component.

    ``edges`` must have two bigint columns. Neighbours are only aggregated or joined, never
    collected into a list, so nodes may have any degree.
    """
    edges = edges.toDF("node", "root")
    while True:
        edges = materialize(
            edges.mapInArrow(_contract_batches, "node BIGINT, root BIGINT")
        )
        if _is_star_forest(edges):
            return edges
        edges = _small_star(materialize(_large_star(edges)))
