import math
import re
import string
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from quadframes.llm import jobs, quality
from tests.llm.corpus import (
    collect_by_id,
    documents,
    make_edge_case_rows,
    generate_text,
)
from tests.support import collect_multiset, connect_duckdb, make_df

LABELS_SCHEMA = "doc_id long, quality int"

# Synthetic low-quality text: all caps, navigation menus and repeated words.
TEXT_CORRUPTIONS = (
    lambda text: text.upper().replace(" ", "!! "),
    lambda text: text.replace(" ", " | "),
    lambda text: " ".join(f"{word} " * 12 for word in text.split()[:15]),
)
HIGH_QUALITY_DOCS = [(n, generate_text(n, 200)) for n in range(240)]
LOW_QUALITY_DOCS = [
    (n, TEXT_CORRUPTIONS[n % 3](generate_text(n, 200))) for n in range(240, 300)
]
PARTIAL_LABELS = [(n, int(n < 240)) for n in range(0, 300, 2)]


def test_tokenizes_into_punctuation_and_non_punctuation_runs():
    texts = ["Ab, cd!! é", None, "", "x x", "Ab,"]
    row_indices, buckets = quality._hash_ngrams(pa.array(texts), 2**40)
    punctuation = re.escape(string.punctuation)
    tokens = [
        re.findall(rf"[{punctuation}]+|[^\s{punctuation}]+", text or "")
        for text in texts
    ]
    assert row_indices.tolist() == [
        i for i, row_tokens in enumerate(tokens) for _ in row_tokens
    ]
    assert np.array_equal(buckets[:, :2], buckets[:, -2:])


def test_drops_low_quality_and_keeps_high_quality_despite_edge_case_rows():
    docs = documents(HIGH_QUALITY_DOCS + LOW_QUALITY_DOCS + make_edge_case_rows(1000))
    labels = make_df(
        LABELS_SCHEMA, [*PARTIAL_LABELS, (0, 1), (1, None), (None, 0), (9999, 1)]
    )
    scored_df = quality.resample_by_importance(docs, labels, buckets=2**10)
    actual = collect_by_id(scored_df)
    assert actual.keys() == {*range(300), *range(1000, 1005)}
    assert all(actual[n].kept for n in [*range(240), 1003])
    assert sum(actual[n].kept for n in range(240, 300)) <= 3
    assert {(actual[n].n_tokens, actual[n].log_weight) for n in (1000, 1001, 1002)} == {
        (0, 0)
    }
    expected = {
        row: n
        for row, n in collect_multiset(docs).items()
        if row[0] is None or actual[row[0]].kept
    }
    assert collect_multiset(quality.drop_rejected(docs, scored_df)) == expected


def test_weights_match_likelihood_ratio_and_top_k_gumbel_keys_are_selected():
    records = HIGH_QUALITY_DOCS[:20] + LOW_QUALITY_DOCS[:10]
    num_buckets = 64
    docs = documents(records)
    actual = collect_by_id(
        quality.resample_by_importance(
            docs, make_df(LABELS_SCHEMA, PARTIAL_LABELS), k=7, buckets=num_buckets
        )
    )
    folds = {row.doc_id: row.fold for row in quality._assign_folds(docs).collect()}
    ngram_counts = {
        n: Counter(quality._hash_ngrams(pa.array([text]), num_buckets)[1].ravel())
        for n, text in records
    }
    prior = quality.PRIOR_PER_BUCKET
    for doc_id, doc_counts in ngram_counts.items():
        train_ids = [n for n in ngram_counts if folds[n] != folds[doc_id]]
        raw_counts = sum(
            (ngram_counts[n] for n in train_ids), Counter(range(num_buckets))
        )
        target_counts = sum(
            (ngram_counts[n] for n in train_ids if (n, 1) in PARTIAL_LABELS), Counter()
        )
        raw_probs = {n: count / raw_counts.total() for n, count in raw_counts.items()}
        ratios = {
            n: (target_counts[n] + prior)
            / (raw_probs[n] * target_counts.total() + prior)
            for n in raw_counts
        }
        normalizer = sum(raw_probs[n] * ratios[n] for n in raw_counts)
        expected = sum(
            count * math.log(ratios[n] / normalizer) for n, count in doc_counts.items()
        )
        assert actual[doc_id].log_weight == pytest.approx(expected)
    ranked = sorted(actual.values(), key=lambda row: -row.gumbel_key)
    assert [row.kept for row in ranked] == [True] * 7 + [False] * 23


def test_equal_weights_give_uniform_deterministic_sample():
    docs = documents([(n, "the same") for n in range(400)])
    labels = make_df(LABELS_SCHEMA, [])

    def sample_doc_ids(df):
        scored_df = quality.resample_by_importance(df, labels, k=100)
        return {row.doc_id for row in scored_df.collect() if row.kept}

    sample = sample_doc_ids(docs)
    assert len(sample) == 100 and 35 < sum(n < 200 for n in sample) < 65
    assert sample_doc_ids(docs.repartition(3)) == sample


def test_keeps_all_documents_without_positive_labels_and_handles_empty_input():
    labels = make_df(LABELS_SCHEMA, [(0, 0)])
    assert (
        quality.resample_by_importance(documents(HIGH_QUALITY_DOCS), labels)
        .filter("NOT kept")
        .isEmpty()
    )
    assert quality.resample_by_importance(documents([]), labels).isEmpty()


def test_job_selection_agrees_with_labels_on_stored_documents(spark, data):
    actual = collect_by_id(jobs.select_by_importance(spark, str(data / "sf0.01")))
    labels = (
        connect_duckdb(data / "sf0.01")
        .sql("SELECT doc_id, quality FROM labels")
        .fetchall()
    )
    assert np.mean([actual[n].kept for n, label in labels if label]) > 0.99
    assert np.mean([actual[n].kept for n, label in labels if not label]) < 0.1
