import random
from itertools import combinations

import numpy as np
import pytest

from quadframes.llm import jobs, minhash, near_duplicates
from tests.llm.corpus import collect_by_id, documents, make_edge_case_rows, words
from tests.support import collect_multiset, connect_duckdb


def reference_duplicate_clusters(records, threshold_percent):
    shingles = {}
    for doc_id, text, *_ in records:
        tokens = (text or "").encode().lower().split()
        starts = range(max(len(tokens) - 4, 1) if tokens else 0)
        shingles[doc_id] = {b" ".join(tokens[start : start + 5]) for start in starts}
    shingles.pop(None, None)
    clusters = {doc_id: {doc_id} for doc_id in shingles}
    for (left_id, left), (right_id, right) in combinations(shingles.items(), 2):
        overlap = len(left & right) if len(left) / 2 < len(right) < 2 * len(left) else 0
        if overlap and 100 * overlap >= threshold_percent * (
            len(left) + len(right) - overlap
        ):
            merged = clusters[left_id] | clusters[right_id]
            clusters |= dict.fromkeys(merged, merged)
    return {
        n: (n, len(shingles[n]), min(cluster), n == min(cluster))
        for n, cluster in clusters.items()
    }


def apply_random_edits(tokens, seed, num_edits):
    rng, edited = random.Random(seed), list(tokens)
    for position in rng.sample(range(len(tokens)), num_edits):
        edited[position] = f"edit{position}"
    return edited


@pytest.mark.parametrize("shared", [800, 850, 950, 1000])
def test_odd_sketches_accurately_estimate_high_similarity(shared):
    hashes = np.random.default_rng(shared).integers(
        2**63, size=(2000, 1000), dtype=np.uint64
    )
    num_exclusive = (1000 - shared) // 2
    signatures = [
        minhash.minhash_signatures(side)
        for side in (hashes[:, num_exclusive:], hashes[:, : 1000 - num_exclusive])
    ]
    estimates = minhash.estimate_similarity(*map(minhash.odd_sketches, signatures))
    assert (
        estimates.mean() == pytest.approx(shared / 1000, abs=0.005)
        and estimates.std() < 0.022
    )
    lsh_params = minhash.choose_lsh_params(80)
    left_keys, right_keys = (minhash.band_keys(side, lsh_params) for side in signatures)
    assert (left_keys == right_keys).any(
        axis=1
    ).all() and estimates.min() > lsh_params.least_estimate > 0.65


def test_dense_clusters_near_threshold_match_brute_force(monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_DOCUMENTS", 12)
    base_tokens = words("base", 200)
    rng = random.Random(0)
    variants = [
        apply_random_edits(base_tokens, seed, 2 + seed % 3) for seed in range(40)
    ]
    texts = [
        apply_random_edits(rng.choice(variants), n, n % 3) for n in range(100, 260)
    ]
    chain_tokens = words("chain", 600)
    texts += [chain_tokens[start : start + 150] for start in range(0, 450, 9)]
    texts += [words(n, 100) for n in range(30)] + [
        words("exact", n) for n in (21, 24, 28)
    ]
    rng.shuffle(texts)
    records = [(n - 50, " ".join(text)) for n, text in enumerate(texts)]
    actual = collect_by_id(
        near_duplicates.group_near_duplicates(documents(records), percent=85)
    )
    assert actual == reference_duplicate_clusters(records, 85)


def test_deduplicates_short_and_edge_case_texts():
    texts = [
        "One two",
        "one\v\tTWO ",
        "one two three",
        "one\xa0two",
        "É",
        "é",
        None,
        "",
        "a " * 9,
    ]
    records = [*enumerate([*texts, "a a a a a", "a a a a"]), *make_edge_case_rows(100)]
    records += [(200, records[-4][1] + " more"), records[0], records[1]]
    docs = documents(records)
    clusters = near_duplicates.group_near_duplicates(docs)
    assert collect_by_id(clusters) == reference_duplicate_clusters(records, 80)
    deduplicated = near_duplicates.drop_near_duplicates(docs, clusters)
    assert deduplicated.columns == docs.columns
    assert collect_multiset(deduplicated) == {
        row: 1 for row in collect_multiset(docs) if row[0] not in (1, 9, 200)
    }


def test_handles_empty_input_and_rejects_invalid_threshold():
    assert near_duplicates.group_near_duplicates(documents([])).isEmpty()
    with pytest.raises(ValueError, match="percent"):
        near_duplicates.group_near_duplicates(documents([]), percent=0)


def test_job_matches_reference_on_stored_documents(spark, data):
    records = (
        connect_duckdb(data / "sf0.01")
        .sql("SELECT doc_id, text FROM documents")
        .fetchall()
    )
    actual = collect_by_id(jobs.group_near_duplicates(spark, str(data / "sf0.01")))
    assert actual == reference_duplicate_clusters(records, 85)
