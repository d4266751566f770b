"""Distributed connected components by randomized contraction (Bögeholz, Brand and Todor, 2020)."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    greatest,
    least,
    lit,
    min_by,
    stack,
    when,
    xxhash64,
)

from starsift.llm import workers
from starsift.operators.joins import find_hot_keys, salted_join
from starsift.sources import scratch

MAX_RESIDUAL_EDGES = 200_000


def connected_components(
    pairs: DataFrame, max_residual_edges: int = MAX_RESIDUAL_EDGES
) -> DataFrame:
    """Return ``(node, root)`` for each BIGINT node connected to another node in ``pairs(one, other)``.

    Each component has one root. Every iteration merges each node into the minimum of itself and its neighbours under
    a random ordering, shrinking the graph by a constant factor. Neighbours are aggregated without building adjacency
    lists, and joins are salted, so high-degree nodes do not cause skew. Each iteration is staged in shared storage.
    To avoid many near-empty final iterations, union-find takes over once at most ``max_residual_edges`` remain.
    """
    edges = _symmetrize_edges(pairs)
    parent_tables = []
    while not parent_tables or edges.count() > max_residual_edges:
        # Reuse each seed for two iterations so that any star graph collapses regardless of its centre's rank.
        parents = scratch.stage(_select_parents(edges, seed=len(parent_tables) // 2))
        parent_tables.append(parents)
        edges = _symmetrize_edges(_contract_edges(edges, parents))
    roots = scratch.stage(
        workers.per_partition(
            edges.coalesce(1), _find_residual_roots, "node BIGINT, root BIGINT"
        )
    )
    for parents in reversed(parent_tables):
        joined = salted_join(parents, roots.toDF("root", "final_root"), ["root"])
        roots = scratch.stage(
            joined.select("node", coalesce("final_root", "root").alias("root"))
        )
    return roots


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union the sets of each node pair in place, compressing paths so every node points to its set's minimum."""
    while (roots[left] != roots[right]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[left], roots[right]),
            np.minimum(roots[left], roots[right]),
        )
        while (roots[roots] != roots).any():
            roots[:] = roots[roots]


def _find_residual_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    endpoints = np.hstack(
        [
            np.empty((2, 0), np.int64),
            *([col.to_numpy() for col in batch.columns] for batch in batches),
        ]
    )
    nodes, node_indices = np.unique(endpoints, return_inverse=True)
    roots = np.arange(len(nodes))
    union_sets(roots, *node_indices.reshape(endpoints.shape))
    yield pa.record_batch({"node": nodes, "root": nodes[roots]})


def _symmetrize_edges(pairs: DataFrame) -> DataFrame:
    edges = pairs.filter(F.col("one") != F.col("other"))
    distinct = edges.select(
        least("one", "other").alias("low"), greatest("one", "other").alias("high")
    ).distinct()
    return scratch.stage(
        distinct.select(
            stack(lit(2), "low", "high", "high", "low").alias("node", "neighbour")
        )
    )


def _select_parents(edges: DataFrame, seed: int) -> DataFrame:
    min_neighbours = edges.groupBy("node").agg(
        min_by("neighbour", xxhash64(lit(seed), "neighbour")).alias("best")
    )
    should_merge = xxhash64(lit(seed), "best") < xxhash64(lit(seed), "node")
    return min_neighbours.select(
        "node", when(should_merge, F.col("best")).otherwise(F.col("node")).alias("root")
    )


def _contract_edges(edges: DataFrame, parents: DataFrame) -> DataFrame:
    hot_keys = find_hot_keys(edges, ["node"])
    with_src_root = salted_join(
        edges.filter(F.col("node") < F.col("neighbour")),
        parents,
        ["node"],
        hot=hot_keys,
    )
    keyed_by_dst = with_src_root.select(
        F.col("root").alias("one"), F.col("neighbour").alias("node")
    )
    return salted_join(keyed_by_dst, parents, ["node"], hot=hot_keys).select(
        "one", F.col("root").alias("other")
    )
