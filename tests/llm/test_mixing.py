import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from quadframes.llm.corpus import uniform
from quadframes.llm.mixing import mix_sources, expand_mix_to_documents
from tests.llm.corpus import documents, make_edge_case_rows
from tests.support import collect_multiset, rows


def make_text(num_words):
    return "word\xa0\x1c\v" * num_words


def reference_targets(sizes, budget):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted_sources)}
    capped_targets = {}
    while True:
        scale = (budget * sizes.total() - sum(capped_targets.values())) / sum(
            weights.values()
        )
        over_cap = [
            source for source in weights if scale * weights[source] > 2 * sizes[source]
        ]
        if not over_cap:
            return capped_targets | {
                source: scale * weight for source, weight in weights.items()
            }
        for source in over_cap:
            capped_targets[source] = 2 * sizes[source]
            del weights[source]


def reference_copy_counts(source_rows):
    """Compute expected copy counts for one source's documents by sorting on Pareto rank."""
    base_copies, remainder = divmod(source_rows[0].target, source_rows[0].source_size)
    weighted_size = sum(math.log1p(row.size) * row.size for row in source_rows)

    def pareto_rank(row):
        probability = min(remainder * math.log1p(row.size) / weighted_size, 1)
        return row.draw / (1 - row.draw) * (1 - probability) / probability

    candidates, sampled_ids, shortfall = (
        sorted(source_rows, key=pareto_rank) if remainder else [],
        set(),
        int(remainder),
    )
    while candidates and candidates[0].size <= shortfall:
        shortfall -= candidates[0].size
        sampled_ids.add(candidates.pop(0).doc_id)
    fit_candidates = [
        row for row in candidates if abs(row.size - shortfall) < shortfall
    ]
    sampled_ids |= (
        {min(fit_candidates, key=lambda row: abs(row.size - shortfall)).doc_id}
        if fit_candidates
        else set()
    )
    return {
        row.doc_id: base_copies + (row.doc_id in sampled_ids) for row in source_rows
    }


def test_targets_and_copy_counts_match_reference(configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    sources = ["hot"] * 9 + ["Zed", "a", "b", "b", "\uffff", "😀", "😀", "", None]
    records = [
        (n, make_text(1 + n * n % 97), sources[n % len(sources)]) for n in range(1500)
    ]
    mix = mix_sources(documents(records).repartition(5), (5, 2, 1), budget=1.5)
    rows_by_source = defaultdict(list)
    sizes = Counter()
    for row in mix.withColumn("draw", uniform("mixing", 0)).drop("document").collect():
        assert row.size == 1 + row.doc_id**2 % 97 and row.taken == row.copies * row.size
        rows_by_source[row.source].append(row)
        sizes[row.source] += row.size
    targets = reference_targets(sizes, 1.5)
    assert sum(map(len, rows_by_source.values())) == 1500
    for source, source_rows in rows_by_source.items():
        assert (source_rows[0].source_size, source_rows[0].target) == pytest.approx(
            (sizes[source], targets[source])
        )
        assert {row.doc_id: row.copies for row in source_rows} == reference_copy_counts(
            source_rows
        )
        assert abs(sum(row.taken for row in source_rows) - targets[source]) < 20


def test_sampling_probability_is_proportional_to_priority():
    docs = documents(
        [(n, "two words") for n in range(4000)] + [(4000, "left out", "other")]
    )
    priority = F.when(F.col("doc_id") % 2 == 0, 3).otherwise(1)
    mix = mix_sources(docs, {"web": 1}, budget=0.4, priority=priority)
    sample_counts = Counter(
        n % 2 for n, copies in rows(mix["doc_id", "copies"]) if copies
    )
    assert sample_counts.total() == 1600 and sample_counts[0] / 2000 == pytest.approx(
        0.6, abs=0.03
    )


def test_mixing_edge_case_rows_preserves_all_columns():
    docs = documents([*make_edge_case_rows(0), (9, None, "silent")])
    mix = mix_sources(docs, (5, 2, 1), budget=3)
    assert mix.count() == 8 and all(
        row.target == 2 * row.source_size for row in mix.collect()
    )
    expected = {
        row: 2 * count
        for row, count in collect_multiset(docs).items()
        if (row[1] or "").strip()
    }
    assert (
        expand_mix_to_documents(mix).columns == docs.columns
        and collect_multiset(expand_mix_to_documents(mix)) == expected
    )


def test_handles_empty_input_and_rejects_negative_weights():
    assert mix_sources(documents([]), (1,)).isEmpty()
    with pytest.raises(ValueError, match="weights"):
        mix_sources(documents([]), (1, -1))
