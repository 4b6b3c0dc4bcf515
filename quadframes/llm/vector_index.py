"""An inverted file (IVF) index of randomly rotated unit vectors, stored in column blocks."""

import math
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadframes.llm.batches import matrix_to_list_column, list_column_to_matrix
from quadframes.llm.corpus import bounded_sample
from quadframes.plans.lineage import materialize

# Approximate minimum number of sampled vectors used to fit each inverted list's centroid.
SAMPLES_PER_LIST = 16

_KMEANS_ITERATIONS = 10
_ROWS_PER_BATCH = 1024


class VectorIndex(NamedTuple):
    """An IVF index whose ``rows`` hold ``vec_id, embedding, list_id`` and rotated ``blocks``."""

    rows: DataFrame
    blocks: list[str]
    rotation: np.ndarray
    centres: np.ndarray


def filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Return ``vec_id, embedding`` for finite, null-free, non-zero vectors, deduplicated by id."""
    is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    is_nonzero = F.exists("embedding", lambda value: value != 0)
    valid = vectors.filter(F.col("vec_id").isNotNull() & is_finite & is_nonzero)
    return valid.select(F.col("vec_id").cast("long"), "embedding").dropDuplicates(
        ["vec_id"]
    )


def split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches to bound the size of matrix products with all centroids or sampled queries."""
    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_BATCH):
            yield batch.slice(start, _ROWS_PER_BATCH)


def to_scaled_matrix(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert vectors to a float64 matrix, scaling each row by a power of two.

    The scaling is exact and prevents overflow when values are squared.
    """
    matrix = list_column_to_matrix(embeddings).astype(np.float64)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row, leaving all-zero rows unchanged."""
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-300)


def _fit_spherical_kmeans(points: np.ndarray, n_clusters: int) -> np.ndarray:
    """Fit spherical k-means, initialized with the first distinct points of a shuffled sample.

    With duplicate centroids, rounding error would break ties and could assign a query and its
    exact duplicates to different lists.
    """
    _, first_indices = np.unique(points.round(6), axis=0, return_index=True)
    centroids = points[np.sort(first_indices)[:n_clusters]]
    for _ in range(_KMEANS_ITERATIONS):
        sums = centroids * 1e-6
        for start in range(0, len(points), _ROWS_PER_BATCH):
            batch = points[start : start + _ROWS_PER_BATCH]
            np.add.at(sums, (batch @ centroids.T).argmax(axis=1), batch)
        centroids = normalize_rows(sums)
    return centroids


def build_index(
    vectors: DataFrame,
    *,
    block_width: int = 16,
    sample_values: int = 2**21,
    seed: int = 0,
) -> VectorIndex:
    """Index the valid ``(vec_id, embedding)`` rows in about sqrt(n) / 2 inverted lists.

    Centroids are fitted on a sample of at most ``sample_values`` scalar values, which also limits
    the number of lists. Rows are dropped if the id is null, or if the vector is null, is all zeros,
    contains a null or non-finite value, or does not have the most common dimension. Rows are
    deduplicated by id, other columns are ignored, and empty input produces an empty index.
    """
    valid = filter_valid_vectors(vectors)
    length_counts = valid.groupBy(F.size("embedding").alias("length")).count()
    n_vectors, dimensions = length_counts.agg(
        F.max(F.struct("count", "length"))
    ).first()[0] or (0, 1)
    valid = valid.filter(F.size("embedding") == dimensions)
    rotation = np.linalg.qr(
        np.random.default_rng(seed).normal(size=(dimensions, dimensions))
    )[0]
    centroids = np.ones((1, dimensions))
    if n_vectors:
        sample = bounded_sample(
            valid, max(sample_values // dimensions, 1), seed, "vec_id"
        )
        points = (
            normalize_rows(to_scaled_matrix(sample.toArrow()["embedding"])) @ rotation
        )
        n_lists = min(math.isqrt(n_vectors) // 2, len(points) // SAMPLES_PER_LIST)
        centroids = _fit_spherical_kmeans(points, max(n_lists, 1))
    block_offsets = {
        f"from_{start}": start for start in range(0, dimensions, block_width)
    }

    def assign_to_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            rotated = normalize_rows(to_scaled_matrix(batch["embedding"])) @ rotation
            batch = batch.append_column(
                "list_id", pa.array((rotated @ centroids.T).argmax(axis=1))
            )
            for name, start in block_offsets.items():
                block = rotated[:, start : start + block_width].astype(np.float32)
                batch = batch.append_column(name, matrix_to_list_column(block))
            yield batch

    new_fields = ["list_id long", *(f"{name} array<float>" for name in block_offsets)]
    schema = ", ".join(
        [*(f"{name} {dtype}" for name, dtype in valid.dtypes), *new_fields]
    )
    rows = materialize(valid.mapInArrow(assign_to_lists, schema))
    return VectorIndex(rows, list(block_offsets), rotation, centroids)
