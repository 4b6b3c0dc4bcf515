"""Normalize obfuscated words and learn which words and stems predict a label.

A term is either a stem (a fixed-length word prefix) or a whole word followed by a space.
"""

import string
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadframes.llm.batches import (
    count_buckets,
    sorted_distinct,
    slice_text_batches,
    tokenize,
)

STEM_LENGTHS = (4, 5, 6, 7)
NUM_FOLDS = 5

# A term must occur in at least this many positive examples to be a candidate.
MIN_EXAMPLES = 3

# Model size limits: candidate terms counted by label, and terms retained in a lexicon.
MAX_CANDIDATES = 200_000
MAX_TERMS = 2_000

# Leetspeak characters and the letters they map to.
LEET_SUBSTITUTIONS = "013457@$!", "oieastasi"

_EDGE_PUNCTUATION = string.punctuation.replace("@", "").replace("$", "") + "«»¡¿“”„‘’…"
_WILSON_Z_SCORE = 3.0
_REDUNDANCY_THRESHOLD = 0.8


def strip_edge_punctuation(vocabulary: pa.Array) -> pa.Array:
    """Strip leading and trailing punctuation from each token."""
    return pc.utf8_rtrim(
        pc.utf8_ltrim(vocabulary.cast(pa.large_string()), _EDGE_PUNCTUATION),
        _EDGE_PUNCTUATION + "$",
    )


def normalize_words(raw_words: pa.Array) -> pa.Array:
    """Lowercase words, decode leetspeak and remove separator characters."""
    words = pc.utf8_lower(raw_words)
    _, offsets, data = words.buffers()
    translation_table = bytes.maketrans(
        *(chars.encode() for chars in LEET_SUBSTITUTIONS)
    )
    buffers = [
        None,
        offsets,
        pa.py_buffer(bytes(data or b"").translate(translation_table)),
    ]
    words = pa.Array.from_buffers(words.type, len(words), buffers, offset=words.offset)
    for separator in ".-_*":
        words = pc.replace_substring(words, separator, "")
    return words


def _extract_terms(words: pa.Array) -> Iterator[pa.Array]:
    """Yield the whole-word terms, then one array per stem length (null if a word is too short)."""
    empty, space = (pa.scalar(text, words.type) for text in ("", " "))
    yield pc.binary_join_element_wise(words, empty, space)
    lengths = pc.utf8_length(words)
    for length in STEM_LENGTHS:
        stems = pc.utf8_slice_codeunits(words, 0, length)
        yield pc.if_else(pc.greater_equal(lengths, length), stems, None)


class Lexicon(NamedTuple):
    """Terms, each with a weight from 0 to 1."""

    terms: list[str]
    weights: np.ndarray

    def weigh(self, words: pa.Array) -> np.ndarray:
        """Return the maximum term weight for each normalized word, or 0 if no term matches."""
        vocabulary = pa.array(self.terms, words.type)
        weights = np.append(self.weights, 0.0)
        term_ids = (
            pc.index_in(terms, vocabulary).fill_null(-1).to_numpy()
            for terms in _extract_terms(words)
        )
        return np.max([weights[ids] for ids in term_ids], axis=0)


def _find_term_occurrences(
    texts: pa.Array, vocabulary: pa.Array | None
) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Return distinct (row index, term id) pairs as two arrays, plus the term vocabulary."""
    tokens = tokenize(texts)
    term_arrays = list(
        _extract_terms(normalize_words(strip_edge_punctuation(tokens.vocabulary)))
    )
    terms = pa.concat_arrays(term_arrays)
    vocabulary = terms.drop_null().unique() if vocabulary is None else vocabulary
    term_ids = (
        pc.index_in(terms, vocabulary)
        .fill_null(-1)
        .to_numpy()
        .reshape(len(term_arrays), -1)
    )
    stride = max(len(vocabulary), 1)
    rows = tokens.rows()
    token_term_ids = term_ids[:, tokens.codes]
    pairs = [sorted_distinct((rows * stride + ids)[ids >= 0]) for ids in token_term_ids]
    return *np.divmod(np.concatenate(pairs), stride), vocabulary


def _select_candidate_terms(positives: DataFrame) -> pa.Array:
    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            _, term_ids, terms = _find_term_occurrences(batch["text"], None)
            counts = np.bincount(term_ids, minlength=len(terms))
            yield pa.record_batch({"term": terms.cast(pa.string()), "n": counts})

    totals = (
        positives.mapInArrow(count_terms, "term string, n long")
        .groupBy("term")
        .sum("n")
    )
    frequent = totals.toDF("term", "n").filter(F.col("n") >= MIN_EXAMPLES)
    terms = (
        frequent.orderBy(F.desc("n"), "term").limit(MAX_CANDIDATES).toArrow()["term"]
    )
    return terms.combine_chunks().cast(pa.large_string())


def _count_terms_by_label(examples: DataFrame, terms: pa.Array) -> np.ndarray:
    """Count examples containing each term by fold and label. The last slot counts all examples."""
    stride = len(terms) + 1

    def get_bucket_indices(batch: pa.RecordBatch) -> np.ndarray:
        rows, term_ids, _ = _find_term_occurrences(batch["text"], terms)
        offsets = (2 * batch["fold"].to_numpy() + batch["label"].to_numpy()) * stride
        return np.concatenate([offsets[rows] + term_ids, offsets + stride - 1])

    return count_buckets(examples, get_bucket_indices, NUM_FOLDS * 2 * stride).reshape(
        NUM_FOLDS, 2, stride
    )


def _compute_term_weights(counts: np.ndarray) -> np.ndarray:
    """Weight terms by how far the Wilson lower bound on their positive rate exceeds the base rate."""
    n_neg, n_pos = counts
    n = np.maximum(n_neg + n_pos, 1)
    z = _WILSON_Z_SCORE
    lower_bound = (n_pos + z**2 / 2 - z * np.sqrt(n_pos * n_neg / n + z**2 / 4)) / (
        n + z**2
    )
    base_rate = (n_pos[-1] + 1) / (n[-1] + 2)
    return (lower_bound[:-1] - base_rate) / (1 - base_rate)


def _build_posting_lists(positives: DataFrame, terms: pa.Array) -> list[list[set[int]]]:
    """Return the ids of the positive examples containing each term, indexed by fold and term."""

    def emit_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            rows, term_ids, _ = _find_term_occurrences(batch["text"], terms)
            matching_docs = batch.select(["doc_id", "fold"]).take(rows)
            yield matching_docs.append_column("term", pa.array(term_ids))

    pairs = positives.mapInArrow(emit_postings, "doc_id long, fold long, term long")
    postings = [[set() for _ in range(len(terms))] for _ in range(NUM_FOLDS)]
    for fold, term, doc_ids in (
        pairs.groupBy("fold", "term").agg(F.collect_list("doc_id")).collect()
    ):
        postings[fold][term] = set(doc_ids)
    return postings


def _drop_redundant_terms(
    terms: list[str], weights: np.ndarray, postings: list[set[int]]
) -> Lexicon:
    """Drop each term that nearly always co-occurs with a single higher-ranked term.

    Otherwise every rare word in a heavily duplicated example would be treated as predictive.
    """
    selected = []
    for term in np.argsort(-weights, kind="stable")[: np.count_nonzero(weights > 0)]:
        doc_ids = postings[term]
        if all(
            len(doc_ids & postings[other]) < _REDUNDANCY_THRESHOLD * len(doc_ids)
            for other in selected
        ):
            selected.append(term)
    return Lexicon([terms[term] for term in selected], weights[selected])


def learn_lexicons(examples: DataFrame) -> tuple[Lexicon, list[Lexicon]]:
    """Fit a full lexicon and out-of-fold lexicons on a bounded ``(doc_id, text, label, fold)`` sample.

    The out-of-fold lexicons let a classifier learn how reliable a lexicon is on unseen text.
    """
    positives = examples.filter(F.col("label") == 1)
    candidates = _select_candidate_terms(positives)
    counts = _count_terms_by_label(examples, candidates)
    train_folds = [
        range(NUM_FOLDS),
        *([n for n in range(NUM_FOLDS) if n != fold] for fold in range(NUM_FOLDS)),
    ]
    weights = np.stack(
        [_compute_term_weights(counts[folds].sum(axis=0)) for folds in train_folds]
    )
    max_weights = weights.max(axis=0)
    top_indices = np.argsort(-max_weights, kind="stable")[
        : min(np.count_nonzero(max_weights > 0), MAX_TERMS)
    ]
    terms = candidates.take(top_indices)
    postings = _build_posting_lists(positives, terms)
    full_lexicon, *out_of_fold_lexicons = (
        _drop_redundant_terms(
            terms.to_pylist(),
            split_weights[top_indices],
            [
                set().union(*(postings[fold][term] for fold in folds))
                for term in range(len(terms))
            ],
        )
        for folds, split_weights in zip(train_folds, weights, strict=True)
    )
    return full_lexicon, out_of_fold_lexicons
