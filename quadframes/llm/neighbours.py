"""Approximate nearest neighbour search by cosine similarity, with adaptive dimension sampling.

After a random rotation, the squared distance over the first d of D dimensions is about d / D of the
total. Each probed inverted list is therefore scanned one block of dimensions at a time. After each
block, a hypothesis test prunes candidates that are almost surely farther than the query's k-th best
(Gao and Long, "High-dimensional approximate nearest neighbor search: with reliable and efficient
distance comparison operations", 2023).

Each query first scans its nearest list. The k-th score from that scan is used as a lower bound for
the remaining lists, so their tasks can prune from the start. Each task handles a bounded partition
of one list and of the queries that probe it, regardless of list size or query count.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quadframes.llm.batches import list_column_to_matrix
from quadframes.llm.corpus import bounded_sample
from quadframes.llm.vector_index import (
    VectorIndex,
    split_batches,
    normalize_rows,
    filter_valid_vectors,
    to_scaled_matrix,
)
from quadframes.plans.lineage import TempTableScope

VECTORS_PER_TASK = 4096
QUERIES_PER_TASK = 1024

# Pruning margin: how far a partial distance must exceed its expectation, in units of 1 / sqrt(d).
SIGNIFICANCE = 2.1

_CANDIDATES_AT_ONCE = 128
_ROUNDING = 1e-5
_HITS = "query_id long, vec_id long, score double, list_id long"


class SearchResult(NamedTuple):
    """The neighbours found, the number of lists probed per query, and recall on sampled queries."""

    neighbours: DataFrame
    probes: int
    recall: float


class _TopKCandidates:
    """Running top-k candidates for each query in a batch, scored on the original vectors."""

    def __init__(self, queries: pa.Table, k: int):
        self.query_ids = queries["query_id"].to_numpy()
        self.vectors = to_scaled_matrix(queries["embedding"])
        fields = [("loss", np.float64), ("vec_id", np.int64), ("list_id", np.int64)]
        self._found = np.zeros((len(queries), k), fields)
        self._found["loss"] = np.inf

    def floors(self) -> np.ndarray:
        """Return each query's k-th best score, or ``-inf`` if it has fewer than k candidates."""
        return -self._found["loss"][:, -1]

    def offer(
        self, candidates: pa.Table, query_idx: np.ndarray, row_idx: np.ndarray
    ) -> None:
        """Score the given (query, candidate row) pairs and merge them into the top k."""
        a = self.vectors[query_idx]
        b = to_scaled_matrix(candidates["embedding"])[row_idx]
        scored = np.zeros(len(row_idx), self._found.dtype)
        norm_products = np.sqrt((a * a).sum(axis=1)) * np.sqrt((b * b).sum(axis=1))
        scored["loss"] = -(a * b).sum(axis=1) / norm_products
        for name in ("vec_id", "list_id"):
            scored[name] = candidates[name].to_numpy()[row_idx]
        updated_queries = np.unique(query_idx)
        k = self._found.shape[1]
        merged = np.concatenate([self._found[updated_queries].ravel(), scored])
        merged_query_idx = np.concatenate([np.repeat(updated_queries, k), query_idx])
        order = np.lexsort((merged["vec_id"], merged["loss"], merged_query_idx))
        group_starts = np.searchsorted(merged_query_idx[order], updated_queries)
        self._found[updated_queries] = merged[
            order[group_starts[:, None] + np.arange(k)]
        ]

    def hits(self) -> pa.Table:
        """Return the current top-k hits, one row per (query, candidate) pair."""
        query_idx, ranks = np.nonzero(np.isfinite(self._found["loss"]))
        entries = self._found[query_idx, ranks]
        columns = (
            self.query_ids[query_idx],
            entries["vec_id"],
            -entries["loss"],
            entries["list_id"],
        )
        return pa.table(list(columns), ["query_id", "vec_id", "score", "list_id"])


def prune_candidate_pairs(
    queries: np.ndarray, blocks: list[np.ndarray], max_sq_distances: np.ndarray
) -> tuple[np.ndarray, np.ndarray, int]:
    """Return the (query, row) index pairs that may be within the query's squared distance bound.

    ``blocks`` holds the candidate vectors split by dimension, and must use the same rotation as
    ``queries``. The third return value is the number of coordinates compared.
    """
    total_dims = queries.shape[1]
    scanned_dims = blocks[0].shape[1]

    def compute_thresholds(num_dims: int) -> np.ndarray:
        ratio = num_dims / total_dims * (1 + SIGNIFICANCE / math.sqrt(num_dims)) ** 2
        return max_sq_distances * min(ratio, 1) + _ROUNDING

    prefix = queries[:, :scanned_dims]
    first_block = blocks[0]
    distances = (
        (prefix**2).sum(axis=1)[:, None]
        + (first_block**2).sum(axis=1)
        - 2 * prefix @ first_block.T
    )
    query_idx, row_idx = np.nonzero(
        distances <= compute_thresholds(scanned_dims)[:, None]
    )
    num_compared = distances.size * scanned_dims
    distances = distances[query_idx, row_idx]
    for block in blocks[1:]:
        diffs = (
            queries[query_idx, scanned_dims : scanned_dims + block.shape[1]]
            - block[row_idx]
        )
        scanned_dims = scanned_dims + block.shape[1]
        num_compared = num_compared + diffs.size
        distances = distances + np.einsum("ij,ij->i", diffs, diffs)
        within_bound = distances <= compute_thresholds(scanned_dims)[query_idx]
        query_idx = query_idx[within_bound]
        row_idx = row_idx[within_bound]
        distances = distances[within_bound]
    return query_idx, row_idx, num_compared


def _rank_inverted_lists(
    embeddings: pa.Array, rotation: np.ndarray, centroids: np.ndarray
) -> np.ndarray:
    """Return all list ids for each query, nearest centroid first."""
    return np.argsort(
        -(to_scaled_matrix(embeddings) @ rotation @ centroids.T), axis=1, kind="stable"
    )


def _assign_probes(
    queries: DataFrame, index: VectorIndex, list_ranks: slice
) -> DataFrame:
    rotation = index.rotation
    centroids = index.centres

    def route_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            for list_ids in _rank_inverted_lists(
                batch["embedding"], rotation, centroids
            )[:, list_ranks].T:
                yield batch.append_column("list_id", pa.array(list_ids))

    columns = (f"{name} {dtype}" for name, dtype in queries.dtypes)
    return queries.mapInArrow(route_queries, ", ".join([*columns, "list_id long"]))


def _scan_probed_lists(probes: DataFrame, index: VectorIndex, k: int) -> DataFrame:
    """Return up to k hits per query from each shard of the lists it probes."""
    rotation = index.rotation
    block_names = index.blocks

    def scan_shard(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        if not len(queries):
            empty_columns = [
                pa.array([], dtype) for dtype in ("int64", "int64", "float64", "int64")
            ]
            return pa.table(empty_columns, ["query_id", "vec_id", "score", "list_id"])
        top_k = _TopKCandidates(queries, k)
        min_scores = queries["floor"].to_numpy()
        rotated = (normalize_rows(top_k.vectors) @ rotation).astype(np.float32)
        candidates = candidates.sort_by("vec_id")
        for start in range(0, len(candidates), _CANDIDATES_AT_ONCE):
            chunk = candidates.slice(start, _CANDIDATES_AT_ONCE)
            max_sq_distances = 2 - 2 * np.maximum(top_k.floors(), min_scores)
            blocks = [list_column_to_matrix(chunk[name]) for name in block_names]
            query_idx, row_idx, _ = prune_candidate_pairs(
                rotated, blocks, max_sq_distances
            )
            is_not_self = (
                top_k.query_ids[query_idx] != chunk["vec_id"].to_numpy()[row_idx]
            )
            top_k.offer(chunk, query_idx[is_not_self], row_idx[is_not_self])
        return top_k.hits()

    def count_partitions(
        df: DataFrame, rows_per_task: int, output_col: str
    ) -> DataFrame:
        return df.groupBy("list_id").agg(
            F.ceil(F.count("*") / rows_per_task).alias(output_col)
        )

    def hash_partition(count_col: str, key_col: str) -> Column:
        return F.pmod(F.xxhash64(key_col), F.col(count_col))

    def explode_partitions(count_col: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(count_col) - 1))

    shard_counts = count_partitions(index.rows, VECTORS_PER_TASK, "shards")
    partition_counts = F.broadcast(
        count_partitions(probes, QUERIES_PER_TASK, "lanes").join(
            shard_counts, "list_id"
        )
    )
    salted_queries = probes.join(partition_counts, "list_id").select(
        *probes.columns,
        explode_partitions("shards").alias("shard"),
        hash_partition("lanes", "query_id").alias("lane"),
    )
    salted_vectors = index.rows.join(partition_counts, "list_id").select(
        *index.rows.columns,
        hash_partition("shards", "vec_id").alias("shard"),
        explode_partitions("lanes").alias("lane"),
    )
    group_keys = "list_id", "shard", "lane"
    return (
        salted_queries.groupBy(*group_keys)
        .cogroup(salted_vectors.groupBy(*group_keys))
        .applyInArrow(scan_shard, _HITS)
    )


def _rank_top_k(hits: DataFrame, k: int) -> DataFrame:
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return hits.withColumn("rank", F.row_number().over(rank_window)).filter(
        F.col("rank") <= k
    )


def _brute_force_search(sample: pa.Table, index: VectorIndex, k: int) -> pa.Table:
    """Find the exact k nearest neighbours of a small query sample by scanning the full index."""

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top_k = _TopKCandidates(sample, k)
        for batch in split_batches(batches):
            batch = batch.sort_by("vec_id")
            scores = (
                top_k.vectors @ normalize_rows(to_scaled_matrix(batch["embedding"])).T
            )
            nearest = np.argsort(-scores.round(12), axis=1, kind="stable")[:, : k + 1]
            is_not_self = (
                batch["vec_id"].to_numpy()[nearest] != top_k.query_ids[:, None]
            )
            query_idx, ranks = np.nonzero(is_not_self)
            top_k.offer(batch, query_idx, nearest[query_idx, ranks])
        yield from top_k.hits().to_batches()

    return _rank_top_k(
        index.rows.drop(*index.blocks).mapInArrow(search_partition, _HITS), k
    ).toArrow()


def _estimate_num_probes(
    sample: pa.Table, ground_truth: pa.Table, index: VectorIndex, target_recall: float
) -> int:
    """Return the minimum number of lists to probe to reach ``target_recall`` on the sample."""
    list_ranks = np.argsort(
        _rank_inverted_lists(sample["embedding"], index.rotation, index.centres), axis=1
    )
    query_idx = np.searchsorted(
        sample["query_id"].to_numpy(), ground_truth["query_id"].to_numpy()
    )
    return 1 + int(
        np.quantile(
            list_ranks[query_idx, ground_truth["list_id"].to_numpy()],
            target_recall,
            method="higher",
        )
    )


def nearest_neighbours(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    *,
    target_recall: float = 0.98,
    sample_queries: int = 256,
    seed: int = 0,
) -> SearchResult:
    """Find the k nearest neighbours of each query ``(vec_id, embedding)``, excluding self-matches.

    ``neighbours`` has ``query_id, rank, vec_id, score``, ranked nearest first with ties broken by
    the smaller id. The score is the exact cosine similarity of the original vectors, in double
    precision.

    Ground truth is computed by brute force for two samples of up to ``sample_queries`` queries.
    The tuning sample determines how many lists to probe to reach ``target_recall``. ``recall`` is
    measured on the held-out sample, or on all queries if there are too few to fill both.

    Queries with invalid vectors return no rows, and duplicate queries count once. If there are
    fewer than k candidates, all are returned.
    """
    queries = filter_valid_vectors(queries).filter(
        F.size("embedding") == len(index.rotation)
    )
    with TempTableScope() as scope:
        queries = scope.save(queries.withColumnRenamed("vec_id", "query_id"))
        sample = bounded_sample(queries, 2 * sample_queries, seed, "query_id").toArrow()
        is_tuning = pc.field("query_id").isin(
            sample["query_id"].to_numpy()[:sample_queries]
        )
        sample = sample.sort_by("query_id")
        ground_truth = _brute_force_search(sample, index, k) if len(sample) else sample
        tuning_truth = ground_truth.filter(is_tuning)
        num_probes = (
            _estimate_num_probes(sample, tuning_truth, index, target_recall)
            if len(tuning_truth)
            else 1
        )

        unbounded = queries.withColumn("floor", F.lit(-math.inf))
        initial_hits = scope.save(
            _rank_top_k(
                _scan_probed_lists(
                    _assign_probes(unbounded, index, slice(1)), index, k
                ),
                k,
            )
        )
        min_scores = initial_hits.filter(F.col("rank") == k).select(
            "query_id", F.col("score").alias("floor")
        )
        # Queries with fewer than k hits in their nearest list probe all lists to fill their top k.
        remaining_probes = _assign_probes(
            queries.join(min_scores, "query_id"), index, slice(1, num_probes)
        ).union(
            _assign_probes(
                unbounded.join(min_scores, "query_id", "anti"), index, slice(1, None)
            )
        )
        hits = initial_hits.drop("rank").union(
            _scan_probed_lists(remaining_probes, index, k)
        )
        neighbours = scope.save(
            _rank_top_k(hits, k).select("query_id", "rank", "vec_id", "score")
        )
        scope.keep(neighbours)
    if len(sample) == 2 * sample_queries:
        ground_truth = ground_truth.filter(~is_tuning)
    if not len(ground_truth):
        return SearchResult(neighbours, num_probes, 1.0)
    pairs = ground_truth.select(["query_id", "vec_id"]).combine_chunks()
    expected = F.broadcast(neighbours.sparkSession.createDataFrame(pairs))
    return SearchResult(
        neighbours,
        num_probes,
        neighbours.join(expected, expected.columns).count() / len(ground_truth),
    )
