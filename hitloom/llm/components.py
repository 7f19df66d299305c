"""Distributed connected components for graphs that do not fit in memory.

Alternating large-star and small-star steps (Kiveris et al., 2014) reduce each component to a star
centred on its smallest node. Before each iteration, every task contracts a bounded batch of edges
locally, which resolves most small components immediately.
"""

from collections.abc import Iterator
from math import ceil

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, when

from hitloom.llm.runtime import Batches, ColumnDict, Materializer, map_batches
from hitloom.plans.joins import skew_safe_join


def connected_components(
    edges: DataFrame, materialize: Materializer, edges_per_task: int = 1 << 20
) -> DataFrame:
    """Given (``node``, ``root``) edges, map each ``node`` to its component's minimum as ``root``.

    Root nodes get no row of their own. Each task buffers about ``edges_per_task`` edges at a time.
    """

    def contract_partition(batches: Batches) -> Iterator[ColumnDict]:
        buffer = []
        for batch in batches:
            buffer.append(
                np.stack([batch["node"].to_numpy(), batch["root"].to_numpy()])
            )
            if sum(chunk.shape[1] for chunk in buffer) >= edges_per_task:
                yield _find_local_components(np.hstack(buffer))
                buffer = []
        if buffer:
            yield _find_local_components(np.hstack(buffer))

    while True:
        edges = materialize(edges)
        coalesced = edges.coalesce(max(ceil(edges.count() / edges_per_task), 1))
        stars = materialize(
            map_batches(coalesced, contract_partition, "node long, root long")
        )
        if _has_converged(stars):
            return stars
        edges = _small_star(_large_star(stars))


def _find_local_components(edges: np.ndarray) -> ColumnDict:
    """Map each node to the smallest reachable node, using hooking and pointer jumping."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    endpoints = endpoints.reshape(edges.shape)
    roots = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while np.any((grandparents := roots[roots]) != roots):
            roots = grandparents
        endpoints = roots[endpoints]
    non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
    return {"node": nodes[non_roots], "root": nodes[roots[non_roots]]}


def _has_converged(stars: DataFrame) -> bool:
    """Check that no node has multiple roots and no root has a root of its own."""
    by_node = stars.selectExpr("stack(2, node, 1, root, 0) AS (node, roots)").groupBy(
        "node"
    )
    degrees = by_node.agg(F.sum("roots").alias("roots"), count("*").alias("links"))
    return degrees.where("roots > 0 AND links > 1").count() == 0


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to the minimum neighbour of its smaller endpoint."""
    min_neighbours = (
        edges.groupBy("node").agg(F.min("root").alias("least")).toDF("root", "least")
    )
    joined = skew_safe_join(edges, min_neighbours, ["root"], "left")
    return joined.select("node", coalesce("least", "root").alias("root")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("least"))
    node = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    return (
        skew_safe_join(edges, min_neighbours, ["node"])
        .select(node, "least")
        .toDF("node", "root")
        .distinct()
    )
