"""Selection of documents that match a target distribution, using importance resampling.

A generative bag-of-n-grams model (hashed unigrams and bigrams) is fitted to the target text, and
another to the raw text. A document's importance weight is its likelihood ratio under the two.
Adding Gumbel noise to the log weights and taking the top k samples k documents without replacement,
in proportion to their weights (Xie et al., "Data selection for language models via importance
resampling", 2023).
"""

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadframes.llm.batches import (
    WHITESPACE,
    build_byte_mask,
    count_buckets,
    splitmix64,
    slice_text_batches,
    tokenize,
)
from quadframes.llm.corpus import (
    bounded_sample,
    select_docs_with_id,
    uniform,
    text_or_empty,
    exclude_ids,
)
from quadframes.plans.lineage import TempTableScope
from quadframes.plans.numbering import add_running_total

# Texts are scored out-of-fold, so label leakage cannot inflate the weights of training examples.
NUM_FOLDS = 4

# Pseudocount per bucket, shared by both models, that shrinks the ratios of rare buckets towards 1.
PRIOR_PER_BUCKET = 50

# Cost of dropping a good document relative to keeping a bad one, used to choose the sample size.
GOOD_LABEL_WEIGHT = 3

# Whitespace separates tokens, and a run of punctuation is a separate token. Case is preserved.
_TOKEN_CLASSES = np.select(
    [build_byte_mask(WHITESPACE), build_byte_mask(string.punctuation.encode())],
    [0, 1],
    2,
).astype(np.uint8)


def _hash_ngrams(texts: pa.Array, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's row index, and a 2 x n array of unigram and bigram hash buckets."""
    tokens = tokenize(texts, _TOKEN_CLASSES)
    row_idx, unigrams = tokens.rows(), tokens.hashes()
    prev_unigrams = np.roll(unigrams, 1)
    prev_unigrams[np.diff(row_idx, prepend=-1) != 0] = 0
    # Repeated-token bigrams share one bucket, since individually they are too rare to learn from.
    bigrams = splitmix64(prev_unigrams) + unigrams
    bigrams[prev_unigrams == unigrams] = 0
    return row_idx, (np.stack([unigrams, bigrams]) % np.uint64(buckets)).astype(
        np.int64
    )


def _assign_folds(docs: DataFrame) -> DataFrame:
    return select_docs_with_id(
        docs, F.pmod(F.xxhash64(text_or_empty()), F.lit(NUM_FOLDS)).alias("fold")
    )


def _with_label_flags(df: DataFrame, examples: DataFrame) -> DataFrame:
    """Add ``is_good`` and ``is_bad`` as 0/1 flags, from a bounded sample of distinct ids."""
    return df.join(F.broadcast(examples), "doc_id", "left").fillna(
        0, ["is_good", "is_bad"]
    )


def _fit_log_ratios(docs: DataFrame, examples: DataFrame, buckets: int) -> np.ndarray:
    """Estimate log(target probability / raw probability) for each fold and bucket."""

    def compute_flat_indices(batch: pa.RecordBatch) -> np.ndarray:
        row_idx, ngrams = _hash_ngrams(batch["text"], buckets)
        group_idx = batch["is_good"].to_numpy() * NUM_FOLDS + batch["fold"].to_numpy()
        return (group_idx[row_idx] * buckets + ngrams).ravel()

    counts = count_buckets(
        _with_label_flags(_assign_folds(docs), examples),
        compute_flat_indices,
        2 * NUM_FOLDS * buckets,
    )
    counts = counts.reshape(2, NUM_FOLDS, buckets)
    non_target, target = counts.sum(axis=1, keepdims=True) - counts
    raw = non_target + target + 1.0
    raw /= raw.sum(axis=1, keepdims=True)
    expected = raw * target.sum(axis=1, keepdims=True)
    target = raw * (target + PRIOR_PER_BUCKET) / (expected + PRIOR_PER_BUCKET)
    return np.log(target / target.sum(axis=1, keepdims=True) / raw)


def _compute_log_weights(docs: DataFrame, log_ratios: np.ndarray) -> DataFrame:
    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            row_idx, ngrams = _hash_ngrams(batch["text"], log_ratios.shape[1])
            token_log_ratios = log_ratios[
                batch["fold"].to_numpy()[row_idx], ngrams
            ].sum(axis=0)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].cast(pa.int64()),
                    "n_tokens": np.bincount(row_idx, minlength=len(batch)),
                    "log_weight": np.bincount(
                        row_idx, token_log_ratios, len(batch)
                    ).astype(float),
                }
            )

    return _assign_folds(docs).mapInArrow(
        score_batches, "doc_id long, n_tokens long, log_weight double"
    )


def _flag_top_k(scored: DataFrame, k: int | None) -> DataFrame:
    """Flag the k largest Gumbel keys as ``kept``, or tune a cutoff on the labels if k is None."""
    key = F.col("gumbel_key")
    cumulative_gain = F.col("ahead")
    gain = (
        GOOD_LABEL_WEIGHT * F.col("is_good") - F.col("is_bad")
        if k is None
        else F.lit(1)
    )
    ordered = scored.withColumn("gain", gain).orderBy(key.desc(), "doc_id")
    ranked, _ = add_running_total(ordered, "gain", "ahead")
    if k is not None:
        return ranked.withColumn("kept", cumulative_gain < k)
    # Cumulative gain peaks between a good and a bad example; the cutoff is their keys' midpoint.
    last_good, first_bad = ranked.agg(
        F.max_by(key, F.when(F.col("is_good") == 1, F.struct(cumulative_gain, -key))),
        F.max_by(key, F.when(F.col("is_bad") == 1, F.struct(cumulative_gain, -key))),
    ).first()
    if last_good is None or first_bad is None or first_bad > last_good:
        return ranked.withColumn("kept", F.lit(True))
    return ranked.withColumn("kept", key >= (last_good + first_bad) / 2)


def resample_by_importance(
    docs: DataFrame,
    labels: DataFrame,
    *,
    k: int | None = None,
    buckets: int = 2**14,
    max_examples: int = 1_000_000,
    seed: int = 0,
) -> DataFrame:
    """Resample documents and return ``doc_id, n_tokens, log_weight, gumbel_key, kept`` for each.

    ``labels`` is ``(doc_id, quality)``, with 1 for good and 0 for bad; at most ``max_examples``
    labels are used. The target model is fitted on the good examples, and the raw model on all
    documents. The ``k`` largest keys are kept, with ties broken by the smaller id. If ``k`` is None,
    the cutoff that best separates good from bad examples is used, so good text is retained
    regardless of its proportion of the corpus.

    A null or empty text has log weight 0. Duplicate rows are collapsed, rows with a null id are
    dropped, and other columns and label values are ignored. If the documents include no good
    example, all weights are equal, and all documents are kept unless ``k`` is given.
    """
    is_good = F.max(F.col("quality").cast("int"))
    valid_labels = labels.filter(F.col("quality").isin(0, 1)).groupBy("doc_id")
    valid_labels = valid_labels.agg(
        is_good.alias("is_good"), (1 - is_good).alias("is_bad")
    )
    with TempTableScope() as scope:
        examples = scope.save(bounded_sample(valid_labels, max_examples, seed))
        weights = _compute_log_weights(
            docs, _fit_log_ratios(docs, examples, buckets)
        ).dropDuplicates(["doc_id"])
        gumbel_key = F.col("log_weight") - F.log(-F.log(uniform("importance", seed)))
        flagged = _flag_top_k(
            scope.save(
                _with_label_flags(weights, examples).withColumn(
                    "gumbel_key", gumbel_key
                )
            ),
            k,
        )
    return flagged.select("doc_id", "n_tokens", "log_weight", "gumbel_key", "kept")


def drop_rejected(docs: DataFrame, selection: DataFrame) -> DataFrame:
    """Drop documents whose ``kept`` flag is false in ``selection``, preserving all columns."""
    return exclude_ids(docs, selection.filter(~F.col("kept")))
