"""Order-preserving packing of documents into training sequences.

Documents are concatenated into one token stream, which is split into context windows. Splits
between documents are free, splits between sentences incur a small penalty, and mid-sentence splits
a larger one. Each padding token also adds to the cost. Dynamic programming with a monotonic queue
finds the minimum-cost splits in linear time.

The stream is range-partitioned by ``doc_id``, so no source or duplicate group can skew a task. Each
task packs one batch of documents at a time, which wastes less than one window per batch.
"""

import os
from collections import deque
from collections.abc import Iterator, Sequence
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quadframes.llm.batches import split_at_offsets, sorted_distinct, slice_text_batches
from quadframes.llm.corpus import text_or_empty
from quadframes.llm.encoding import CachingEncoder, validate_tokenizer_definition

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# Bytes of text per batch, enough for over a thousand windows of 1,024 tokens.
RUN_BYTES = 4 * 2**20

PIECES = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
    "copy int, ids binary"
)


class SplitPenalties(NamedTuple):
    """Penalties for splitting a document, measured in padding tokens."""

    between_sentences: int = 8
    inside_sentence: int = 48


def find_optimal_splits(
    positions: Sequence[int], penalties: Sequence[int], window: int
) -> list[int]:
    """Select the window ends from ``positions`` that minimize padding plus split penalties.

    ``positions`` must be positive and increase to the end of the stream in steps of at most
    ``window``. Total padding is ``window`` per split minus the fixed stream length, so a position's
    best predecessor is the cheapest split within one window: the front of the monotonic queue.
    """
    queue = deque([(0, 0, -1)])
    predecessors = []
    for idx, (position, penalty) in enumerate(zip(positions, penalties, strict=True)):
        while queue[0][1] < position - window:
            queue.popleft()
        cost, _, prev_idx = queue[0]
        cost += window + penalty
        predecessors.append(prev_idx)
        while queue[-1][0] >= cost:
            queue.pop()
        queue.append((cost, position, idx))
    splits, idx = [], len(positions) - 1
    while idx >= 0:
        splits.append(positions[idx])
        idx = predecessors[idx]
    return splits[::-1]


def _find_candidate_splits(
    doc_offsets: np.ndarray,
    sentence_ends: np.ndarray,
    window: int,
    penalties: SplitPenalties,
) -> tuple[list[int], list[int]]:
    """Return split positions and costs. Only long sentences get evenly spaced interior splits."""
    boundaries = sorted_distinct(np.concatenate([doc_offsets, sentence_ends]))
    step = max(window // 64, 1)
    lengths = np.diff(boundaries)
    counts = np.where(lengths > window // 16, (lengths - 1) // step, 0)
    step_numbers = (
        np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts) + 1
    )
    costs = np.full(doc_offsets[-1] + 1, -1, np.int32)
    costs[np.repeat(boundaries[:-1], counts) + step_numbers * step] = (
        penalties.inside_sentence
    )
    costs[sentence_ends] = penalties.between_sentences
    costs[doc_offsets[1:]] = 0
    positions = np.flatnonzero(costs >= 0)
    return positions.tolist(), costs[positions].tolist()


def _build_pieces_batch(
    batch: pa.RecordBatch,
    token_ids: np.ndarray,
    doc_offsets: np.ndarray,
    splits: np.ndarray,
    first_sequence_id: int,
) -> pa.RecordBatch:
    """Build one row per span delimited by ``doc_offsets`` and ``splits``, which both start at 0."""
    boundaries = sorted_distinct(np.concatenate([doc_offsets, splits]))
    starts = boundaries[:-1]
    doc_idx = np.searchsorted(doc_offsets, starts, "right") - 1
    window_idx = np.searchsorted(splits, starts, "right") - 1
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"].take(doc_idx),
            "start": starts - doc_offsets[doc_idx],
            "length": np.diff(boundaries),
            "doc_tokens": np.diff(doc_offsets)[doc_idx],
            "sequence_id": first_sequence_id + window_idx,
            "offset": starts - splits[window_idx],
            "copy": batch["copy"].take(doc_idx),
            "ids": split_at_offsets(
                token_ids.astype("<u4", copy=False), 4 * boundaries
            ).cast(pa.binary()),
        }
    )


def pack_documents(
    docs: DataFrame,
    tokenizer: str | None = None,
    *,
    window: int = 1024,
    end_id: int = 0,
    penalties: SplitPenalties = SplitPenalties(),
) -> DataFrame:
    """Pack documents, ordered by ``doc_id``, into sequences of at most ``window`` tokens.

    Returns one row per piece: ``doc_id``; its ``start`` and ``length`` within the document's
    ``doc_tokens`` tokens, the last of which is ``end_id``; its ``sequence_id`` and ``offset`` in
    that sequence; ``copy``; and its token ``ids`` as little-endian uint32. Sequence ids are
    monotonically increasing but not consecutive.

    ``tokenizer`` is the path to a byte-level tokenizer file, and defaults to the one in the
    ``TOKENIZER_DIR`` directory. The file is only needed on the driver.

    A null or empty text is encoded as just ``end_id``. Every row is packed: duplicates are adjacent
    and numbered from 0 in ``copy``, and rows with a null id come first. Other columns are ignored.
    """
    if window < 1 or min(penalties) < 0:
        raise ValueError("the window must be positive, and no penalty negative")
    path = (
        Path(tokenizer)
        if tokenizer
        else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )
    definition = path.read_text(encoding="utf-8")
    validate_tokenizer_definition(definition)
    # Workers reuse broadcast values across tasks, so storing the encoder there preserves its cache.
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        {"definition": definition}
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if "encoder" not in tokenizer_broadcast.value:
            tokenizer_broadcast.value["encoder"] = CachingEncoder(
                tokenizer_broadcast.value["definition"]
            )
        encoder = tokenizer_broadcast.value["encoder"]
        num_sequences = 0
        for batch in slice_text_batches(batches, RUN_BYTES):
            token_ids, offsets = encoder.encode(batch["text"])
            token_ids = np.insert(token_ids, offsets[1:], end_id)
            doc_offsets = offsets + np.arange(len(offsets))
            candidates = _find_candidate_splits(
                doc_offsets, encoder.sentence_ends(token_ids), window, penalties
            )
            splits = np.array([0, *find_optimal_splits(*candidates, window)])
            yield _build_pieces_batch(
                batch,
                token_ids,
                doc_offsets,
                splits,
                (batch["range"][0].as_py() << 32) + num_sequences,
            )
            num_sequences += len(splits) - 1

    texts = docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    copy_idx = F.row_number().over(Window.partitionBy("doc_id").orderBy("text")) - 1
    ordered = texts.repartitionByRange("doc_id").withColumn("copy", copy_idx)
    ordered = ordered.sortWithinPartitions("doc_id", "text")
    return ordered.withColumn("range", F.spark_partition_id()).mapInArrow(
        pack_partition, PIECES
    )


def with_checksums(pieces: DataFrame) -> DataFrame:
    """Add an ``ids_crc32`` checksum so data loaders can verify each piece's token ids."""
    span_cols = "doc_id", "start", "length"
    return pieces.select(
        *span_cols, F.crc32("ids").alias("ids_crc32"), *pieces.drop(*span_cols).columns
    )
