"""Shingling, MinHash signatures, LSH band keys and odd sketches.

An odd sketch is a bitmap in which each MinHash value flips one bit. Matching values cancel out in
the XOR of two sketches, so its population count reflects only the values that differ. This makes
the sketch compact yet accurate for high similarities (Mitzenmacher, Pagh and Pham, "Efficient
estimation for high similarities using odd sketches", 2014).
"""

import math
from collections.abc import Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from quadframes.llm.batches import splitmix64, sorted_distinct, tokenize

NUM_HASHES = 512
SKETCH_BITS = 1024
MAX_BANDS = 48

# Maximum probability that a pair exactly at the similarity threshold shares no band.
MAX_FALSE_NEGATIVE_RATE = 1e-6

# Prune a pair only if its sketch estimate is this many standard deviations below the threshold.
NUM_STD_DEVS = 5

_SHINGLES_PER_BATCH = 256


class LshParams(NamedTuple):
    """LSH parameters for finding pairs with at least ``percent`` similarity."""

    percent: int
    bands: int
    band_rows: int
    least_estimate: float


def choose_lsh_params(percent: int) -> LshParams:
    """Choose the most selective banding and a sketch cutoff that keep false negatives negligible."""
    if not 30 <= percent < 100:
        raise ValueError(f"the similarity must be from 30 to 99 percent, got {percent}")
    similarity = percent / 100

    def count_required_bands(rows: int) -> int:
        return math.ceil(
            math.log(MAX_FALSE_NEGATIVE_RATE) / math.log1p(-(similarity**rows))
        )

    rows = max(
        n
        for n in range(1, 33)
        if count_required_bands(n) <= min(MAX_BANDS, NUM_HASHES // n)
    )
    # The odd-bit count has two sources of variance: how many hashes differ, and their collisions.
    n_differing = 2 * NUM_HASHES * (1 - similarity)
    decay = math.exp(-2 * n_differing / SKETCH_BITS)
    sampling_var = decay**2 * 2 * n_differing * similarity
    collision_var = SKETCH_BITS / 4 * (1 - decay**2) - n_differing * decay**2
    max_odd_bits = SKETCH_BITS / 2 * (1 - decay) + NUM_STD_DEVS * math.sqrt(
        sampling_var + collision_var
    )
    return LshParams(
        percent,
        count_required_bands(rows),
        rows,
        float(_similarity_from_odd_bits(np.float64(max_odd_bits))),
    )


def shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return the sorted 64-bit hashes of each text's distinct ``shingle_size``-word shingles.

    Text is ASCII-lowercased and split on whitespace. A text with fewer than ``shingle_size`` words
    yields a single shingle, and a text with no words yields an empty set.
    """
    tokens = tokenize(pc.ascii_lower(texts))
    word_hashes = tokens.hashes()
    words_remaining = tokens.offsets[1:][tokens.rows()] - np.arange(len(word_hashes))
    shingles = word_hashes
    for offset in range(1, shingle_size):
        shingles = splitmix64(shingles) + np.roll(word_hashes, -offset) * (
            words_remaining > offset
        )
    return [
        sorted_distinct(
            shingles[start : max(end - shingle_size + 1, min(start + 1, end))]
        )
        for start, end in pairwise(tokens.offsets.tolist())
    ]


def minhash_signatures(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Compute ``NUM_HASHES`` MinHash values per non-empty set, rehashed with a per-position salt."""
    salts = splitmix64(np.arange(1, NUM_HASHES + 1, dtype=np.uint64))
    multipliers = salts.astype(np.uint32) | np.uint32(1)
    signatures = np.full((len(sets), NUM_HASHES), 2**32 - 1, np.uint32)
    products = np.empty((_SHINGLES_PER_BATCH, NUM_HASHES), np.uint32)
    for signature, shingles in zip(signatures, sets, strict=True):
        odd_hashes = splitmix64(shingles).astype(np.uint32) | np.uint32(1)
        for start in range(0, len(odd_hashes), _SHINGLES_PER_BATCH):
            batch = odd_hashes[start : start + _SHINGLES_PER_BATCH, None]
            permuted = np.multiply(batch, multipliers, out=products[: len(batch)])
            np.minimum(signature, permuted.min(axis=0), out=signature)
    return splitmix64(signatures + salts)


def band_keys(samples: np.ndarray, params: LshParams) -> np.ndarray:
    """Compute one LSH key per band. Signatures that agree on a whole band share its key."""
    band_hashes = samples[:, : params.bands * params.band_rows]
    return (
        band_hashes.reshape(len(samples), params.bands, params.band_rows)
        .sum(axis=2)
        .view(np.int64)
    )


def odd_sketches(samples: np.ndarray) -> np.ndarray:
    """Compress each MinHash signature into ``SKETCH_BITS`` parity bits, packed in 64-bit words."""
    bit_positions = (samples % np.uint64(SKETCH_BITS)).astype(np.int64)
    flat_indices = bit_positions + SKETCH_BITS * np.arange(len(samples))[:, None]
    parities = (
        np.bincount(flat_indices.ravel(), minlength=SKETCH_BITS * len(samples)) & 1
    )
    return (
        np.packbits(parities.astype(np.uint8))
        .view(np.int64)
        .reshape(-1, SKETCH_BITS // 64)
    )


def _similarity_from_odd_bits(odd_bits: np.ndarray) -> np.ndarray:
    parity_bias = np.maximum(1 - 2 * odd_bits / SKETCH_BITS, 1 / SKETCH_BITS)
    return np.maximum(1 + SKETCH_BITS / (4 * NUM_HASHES) * np.log(parity_bias), 0)


def estimate_similarity(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Estimate the Jaccard similarity for each pair of odd sketches."""
    return _similarity_from_odd_bits(
        np.bitwise_count((left ^ right).view(np.uint64)).sum(axis=-1)
    )
