"""Fuzzy text fingerprints using context-triggered piecewise hashing (CTPH).

Text is split into chunks wherever a rolling hash of the last few bytes falls below a threshold, so
insertions and deletions do not affect chunks elsewhere in the text. Each chunk contributes one
signature character, and signatures are compared by edit distance (Kornblum, "Identifying almost
identical files using context triggered piecewise hashing", 2006).

A fingerprint has the format ``size:signature:signature``, with signatures for the block size and
for twice that size. Both public functions operate row by row and require no shuffle.
"""

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from quadframes.llm.batches import splitmix64

CONTEXT_BYTES = 8
MAX_CHUNKS = 64

# Unrelated signatures share individual characters by chance, but rarely a substring this long.
MIN_COMMON_SUBSTRING_LENGTH = 4

_BASE64_ALPHABET = np.frombuffer(
    f"{string.ascii_letters}{string.digits}+/".encode(), np.uint8
)
_MAX_HASH = 2**64 - 1
_PAIRS_PER_BATCH = 512


def _rolling_hashes(data: bytes) -> np.ndarray:
    """Hash the sliding window of ``CONTEXT_BYTES`` bytes ending at each position."""
    padded = b"\xff" * (CONTEXT_BYTES - 1) + data
    return splitmix64(np.ndarray(len(data), "<u8", padded, strides=(1,)).copy())


def _find_chunk_boundaries(hashes: np.ndarray) -> tuple[int, np.ndarray]:
    """Return the lowest level that yields at most ``MAX_CHUNKS`` chunks, and their boundaries.

    At level n, one window in 2 ** n triggers a boundary. Only a window's first occurrence counts,
    so a repeated phrase can neither saturate the signature nor leave it empty.
    """
    level = max(len(hashes).bit_length() - 8, 0)
    while True:
        positions = np.flatnonzero(hashes <= _MAX_HASH >> level)
        unique_hashes, first_indices = np.unique(hashes[positions], return_index=True)
        if len(unique_hashes) >= MAX_CHUNKS:
            level = 65 - int(unique_hashes[MAX_CHUNKS - 1]).bit_length()
            return level, np.sort(
                positions[first_indices[unique_hashes <= _MAX_HASH >> level]]
            )
        if level == 0:
            return level, np.sort(positions[first_indices])
        level = max(level - 3, 0)


def _compute_fingerprint(data: bytes) -> str:
    if not data:
        return "1::"
    hashes = _rolling_hashes(data)
    level, boundaries = _find_chunk_boundaries(hashes[:-1])

    def build_signature(chunk_ends: np.ndarray) -> str:
        chunk_hashes = np.add.reduceat(hashes, np.concatenate([[0], chunk_ends + 1]))
        return _BASE64_ALPHABET[chunk_hashes % len(_BASE64_ALPHABET)].tobytes().decode()

    coarse_boundaries = boundaries[hashes[boundaries] <= _MAX_HASH >> (level + 1)]
    return (
        f"{2**level}:{build_signature(boundaries)}:{build_signature(coarse_boundaries)}"
    )


def _signature_similarity(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return ``1 - indel distance / combined length`` for each pair of signatures.

    A signature's positions fit in a 64-bit mask, so the longest common subsequence takes only a few
    operations per character (Hyyrö, "Bit-parallel LCS-length computation revisited", 2004).
    """
    a, b = (side.view(np.uint8).reshape(-1, MAX_CHUNKS) for side in (left, right))
    char_matches = (b[:, :, None] == a[:, None, :]) & (b[:, :, None] > 0)
    unmatched = np.full(len(a), _MAX_HASH, np.uint64)
    for match_mask in (
        np.packbits(char_matches, axis=2, bitorder="little").view("<u8")[:, :, 0].T
    ):
        matched = unmatched & match_mask
        unmatched = (unmatched + matched) | (unmatched - matched)
    lengths = np.stack([np.count_nonzero(a, axis=1), np.count_nonzero(b, axis=1)])
    runs = char_matches
    has_common_substring = np.ones(len(a), bool)
    for length in range(2, MIN_COMMON_SUBSTRING_LENGTH + 1):
        runs = runs[:, :-1, :-1] & runs[:, 1:, 1:]
        has_common_substring &= runs.any(axis=(1, 2)) | (
            lengths.max(axis=0) < 2 * length
        )
    return (
        has_common_substring
        * 2.0
        * np.bitwise_count(~unmatched)
        / np.maximum(lengths.sum(axis=0), 1)
    )


def _parse_signatures_by_block_size(text: str) -> dict[int, str]:
    block_size, fine, coarse = text.split(":")
    return {int(block_size): fine, 2 * int(block_size): coarse}


def _fingerprint_batch(texts: pa.Array) -> pa.Array:
    return pa.array(
        [_compute_fingerprint(text.as_py()) for text in texts.cast(pa.binary())],
        pa.string(),
    )


def _similarity_batch(left: pa.Array, right: pa.Array) -> pa.Array:
    best_scores = np.zeros(len(left))
    signature_pairs = []
    for row, (left_fp, right_fp) in enumerate(
        zip(left.to_pylist(), right.to_pylist(), strict=True)
    ):
        if left_fp is None or right_fp is None:
            best_scores[row] = np.nan
        elif left_fp == right_fp:
            best_scores[row] = 1
        else:
            a, b = _parse_signatures_by_block_size(
                left_fp
            ), _parse_signatures_by_block_size(right_fp)
            signature_pairs += [(row, a[size], b[size]) for size in a.keys() & b.keys()]
    for start in range(0, len(signature_pairs), _PAIRS_PER_BATCH):
        rows, *sides = zip(
            *signature_pairs[start : start + _PAIRS_PER_BATCH], strict=True
        )
        scores = _signature_similarity(
            *(np.array(side, f"S{MAX_CHUNKS}") for side in sides)
        )
        np.maximum.at(best_scores, list(rows), scores)
    return pa.array(best_scores, mask=np.isnan(best_scores))


def fingerprint(text: Column | str) -> Column:
    """Compute a fuzzy fingerprint of at most about 140 characters for a text of any length.

    Identical texts have identical fingerprints. Null or empty text yields ``1::``.
    """
    return F.arrow_udf(_fingerprint_batch, "string")(text)


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the highest similarity, from 0 to 1, over the block sizes two fingerprints share.

    Returns 1 for identical fingerprints and null if either is null. Returns 0 if they share no
    block size or no substring of ``MIN_COMMON_SUBSTRING_LENGTH`` characters (fewer for very short
    signatures).
    """
    return F.arrow_udf(_similarity_batch, "double")(left, right)
