"""Compute connected components of a graph of any size by contracting it until it fits in a single task."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    xxhash64,
)

from nightyield.llm.frames import materialise
from nightyield.operators.relational import salted_join

EDGE_SCHEMA = "a long, b long"

# Maximum number of edges that a single task holds in memory (4 MB).
EDGES_PER_TASK = 250_000


def union_sets(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Union the sets of ``a[i]`` and ``b[i]``. On entry and exit, ``roots`` maps each element to its set's minimum."""
    while (disjoint := roots[a] != roots[b]).any():
        a, b = roots[a[disjoint]], roots[b[disjoint]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents


def build_spanning_edges(nodes: np.ndarray, roots: np.ndarray) -> pa.RecordBatch:
    """Build an edge from each non-root node to its root, connecting each set with a linear number of edges."""
    is_non_root = roots != np.arange(len(roots))
    return pa.record_batch({"a": nodes[is_non_root], "b": nodes[roots[is_non_root]]})


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each ``node`` that has an edge to another node with its ``component``, identified by a member node.

    ``edges`` follows ``EDGE_SCHEMA``. Each iteration merges every node into whichever of itself and its neighbours
    has the lowest hash. The hash is reseeded each time, so the graph shrinks by a constant factor regardless of its
    shape, and the number of iterations is logarithmic.
    """
    contractions: list[DataFrame] = []
    while True:
        without_self_loops = edges.filter(col("a") != col("b"))
        edges = without_self_loops.select(
            greatest("a", "b").alias("a"), least("a", "b").alias("b")
        )
        edges = materialise(edges.distinct())
        if edges.count() <= edges_per_task:
            break
        endpoints = explode(array("a", "b"))
        neighbours = edges.withColumn("node", endpoints).withColumn(
            "neighbour", endpoints
        )
        representative = min_by(
            "neighbour", xxhash64(lit(len(contractions)), "neighbour")
        )
        contractions.append(
            materialise(
                neighbours.groupBy("node").agg(representative.alias("component"))
            )
        )
        for endpoint, other_endpoint in ("ab", "ba"):
            relabelled = salted_join(
                edges.withColumnRenamed(endpoint, "node"), contractions[-1], ["node"]
            )
            edges = relabelled.select(col("component").alias(endpoint), other_endpoint)

    labels = materialise(
        edges.coalesce(1).mapInArrow(_label_components, "node long, component long")
    )
    for contraction in reversed(contractions):
        joined = salted_join(
            contraction, labels.toDF("component", "above"), ["component"], "left"
        )
        labels = materialise(
            joined.select("node", coalesce("above", "component").alias("component"))
        )
    return labels


def _label_components(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if edge_arrays := [
        np.stack([batch["a"].to_numpy(), batch["b"].to_numpy()]) for batch in batches
    ]:
        nodes, endpoint_indices = np.unique(np.hstack(edge_arrays), return_inverse=True)
        roots = np.arange(len(nodes))
        union_sets(roots, *endpoint_indices.reshape(2, -1))
        yield pa.record_batch({"node": nodes, "component": nodes[roots]})
