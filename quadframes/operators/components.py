"""Connected components by iterative graph contraction.

In each pass, every task finds the local components of a bounded chunk of edges. When tasks assign
different roots to the same node, those roots form the edges of the next, smaller pass. Roots are
chosen by a hash reseeded on each pass, so the number of passes is logarithmic even on a long chain
(Bögeholz, Brand and Todor, "In-database connected component analysis", ICDE 2020).
"""

from collections.abc import Iterator
from itertools import count, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadframes.plans.lineage import TempTableScope

# Maximum number of Arrow batches of edges a task merges at once, regardless of partition size.
BATCHES_PER_MERGE = 100

# Target minimum number of edges per task, since small partitions achieve little contraction.
EDGES_PER_TASK = 250_000


def _label_components(endpoints: np.ndarray, n_nodes: int) -> np.ndarray:
    """Label nodes 0 to n_nodes - 1 with the smallest node reachable via ``endpoints`` (2 x n)."""
    root = np.arange(n_nodes)
    while True:
        low, high = np.sort(root[endpoints], axis=0)
        if np.array_equal(low, high):
            return root
        np.minimum.at(root, high, low)
        while not np.array_equal(root, compressed := root[root]):
            root = compressed


def _find_local_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    while chunk := list(islice(batches, BATCHES_PER_MERGE)):
        a, b, a_hash, b_hash = pa.Table.from_batches(chunk).columns
        encoded = pa.concat_arrays(a.chunks + b.chunks).dictionary_encode()
        nodes = encoded.dictionary
        endpoints = encoded.indices.to_numpy().reshape(2, -1)
        hashes = np.empty(len(nodes), np.int64)
        hashes[endpoints] = [a_hash.to_numpy(), b_hash.to_numpy()]
        hash_order = np.argsort(hashes)
        roots = _label_components(np.argsort(hash_order)[endpoints], len(nodes))
        yield pa.record_batch(
            {"node": nodes.take(hash_order), "root": nodes.take(hash_order[roots])}
        )


def _contract_edges(edges: DataFrame, seed: int, n_partitions: int) -> DataFrame:
    """Return task-local ``(node, root)`` pairs, rebalancing high-degree nodes across tasks."""
    symmetric_edges = edges.select(
        F.stack(F.lit(2), "a", "b", "b", "a").alias("a", "b")
    )
    rebalanced = symmetric_edges.hint("rebalance", "a").coalesce(n_partitions)
    hashed = rebalanced.withColumns(
        {f"{name}_hash": F.xxhash64(F.lit(seed), name) for name in "ab"}
    )
    node_type = dict(edges.dtypes)["a"]
    return hashed.mapInArrow(_find_local_roots, f"node {node_type}, root {node_type}")


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return ``(node, component)``, treating the two-column ``edges`` as an undirected graph.

    Each component is identified by one of its nodes. Nodes with only self-loops are omitted.
    """
    edges = edges.toDF("a", "b").filter(F.col("a") != F.col("b"))
    levels = []
    with TempTableScope() as temp_tables:
        for seed in count():
            edges, n_edges = temp_tables.save_counted(edges)
            roots = temp_tables.save(
                _contract_edges(edges, seed, n_edges // edges_per_task + 1)
            )
            assignments = roots.groupBy("node").agg(
                F.min("root").alias("component"),
                (F.min("root") != F.max("root")).alias("disputed"),
            )
            level, has_conflicts = temp_tables.save_measured(
                assignments, F.bool_or("disputed")
            )
            levels.append(level)
            if not has_conflicts:
                break
            conflicts = roots.join(level.filter("disputed"), "node").filter(
                "root != component"
            )
            edges = conflicts.select("root", "component").distinct().toDF("a", "b")
        merged = levels.pop()
        for level in reversed(levels):
            parents = merged.select(
                F.col("node").alias("component"), F.col("component").alias("top")
            )
            resolved = F.coalesce("top", "component").alias("component")
            merged = temp_tables.save(
                level.join(parents, "component", "left").select("node", resolved)
            )
        return temp_tables.keep(merged).select("node", "component")
