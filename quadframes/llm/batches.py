"""Process Arrow text batches within a task without creating a Python object per word."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLICE_BYTES = 2 * 2**20
WHITESPACE = b" \t\n\v\f\r"


def slice_text_batches(
    batches: Iterable[pa.RecordBatch],
    target_bytes: int = SLICE_BYTES,
    row_bytes: int = 0,
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of about ``target_bytes`` to bound memory usage.

    A row's size is the byte length of its ``text`` plus ``row_bytes``. Rows are never split.
    """
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy() + row_bytes
        boundaries = np.flatnonzero(np.diff(np.cumsum(sizes) // target_bytes)) + 1
        for start, end in pairwise([0, *boundaries.tolist(), len(batch)]):
            if end > start:
                yield batch.slice(start, end - start)


def build_byte_mask(byte_values: bytes) -> np.ndarray:
    """Return a 256-entry lookup table that is true for each byte in ``byte_values``."""
    mask = np.zeros(256, bool)
    mask[list(byte_values)] = True
    return mask


def to_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts' concatenated bytes and their n + 1 offsets, treating nulls as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_at_offsets(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return zero-copy slices of ``data`` between consecutive byte offsets."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def matrix_to_list_column(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to a list column with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def list_column_to_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length lists to a matrix."""
    return pc.list_flatten(column).to_numpy().reshape(len(column), -1)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer, so each output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Sort and deduplicate values. Several times faster than ``np.unique`` on integers."""
    values = np.sort(values)
    is_first = np.ones(len(values), bool)
    is_first[1:] = values[1:] != values[:-1]
    return values[is_first]


class Tokens(NamedTuple):
    """Dictionary-encoded tokens: text i has ``vocabulary[codes[offsets[i]:offsets[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    def rows(self) -> np.ndarray:
        """Return the row index of each token's source text."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each token's bytes."""
        vocab_bytes = self.vocabulary.to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64)[
            self.codes
        ]


def tokenize(texts: pa.Array, class_lookup: np.ndarray | None = None) -> Tokens:
    """Split texts into runs of bytes of the same class, dropping runs of class 0.

    ``class_lookup`` maps each byte value to its class. By default, texts are split on whitespace.
    """
    data, offsets = to_utf8_buffers(texts)
    byte_classes = (
        ~build_byte_mask(WHITESPACE) if class_lookup is None else class_lookup
    )[data]
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = byte_classes[1:] != byte_classes[:-1]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    is_token = byte_classes[boundaries[:-1]] != 0
    encoded = split_at_offsets(data, boundaries).filter(is_token).dictionary_encode()
    token_offsets = np.searchsorted(boundaries[:-1][is_token], offsets)
    return Tokens(encoded.dictionary, encoded.indices.to_numpy(), token_offsets)


def count_buckets(
    df: DataFrame, bucket_fn: Callable[[pa.RecordBatch], np.ndarray], num_buckets: int
) -> np.ndarray:
    """Count how often ``bucket_fn`` returns each bucket index across all texts in ``df``.

    Each task pre-aggregates its counts, so the shuffle and result do not grow with text volume.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(num_buckets, np.int64)
        for batch in slice_text_batches(batches):
            counts += np.bincount(bucket_fn(batch), minlength=num_buckets)
        buckets = np.flatnonzero(counts)
        yield pa.record_batch({"cell": buckets, "n": counts[buckets]})

    partial_counts = df.mapInArrow(count_partition, "cell long, n long")
    totals = partial_counts.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(num_buckets, np.int64)
    counts[totals["cell"].to_numpy()] = totals["n"].to_numpy()
    return counts
