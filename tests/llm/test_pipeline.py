import hashlib
from collections import Counter

import pytest

import corpus_pipeline
from quadframes.plans.lineage import materialize
from tests.llm.corpus import documents, make_edge_case_rows, generate_text
from tests.support import collect_column, make_df, rows

# A fake credential.
SECRET = hashlib.sha1(b"pipeline").hexdigest()


@pytest.fixture
def tables(tmp_path):
    labels = make_df(
        "doc_id long, quality int", [(n, int(n < 200)) for n in range(0, 240, 2)]
    )
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    return str(tmp_path)


def run_stages(spark, docs, tables_dir):
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        results[name] = materialize(stage(spark, docs, tables_dir))
        assert name == "packing" or results[name].dtypes == docs.dtypes
        docs = results[name]
    return results


def test_stage_outputs_propagate_downstream(spark, tables):
    records = [(n, generate_text(n, 300), f"source{n % 4}") for n in range(200)]
    records += [
        (n, generate_text(n, 300).upper().replace(" ", "!! "))
        for n in range(200, 240, 2)
    ]
    records += [(300, generate_text(7, 300)), (301, generate_text(7, 300) + " ba")]
    records += [(302, f"{generate_text(302, 300)} {SECRET}")]
    results = run_stages(spark, documents(records + make_edge_case_rows(1000)), tables)
    filtered, deduplicated, masked, mixed, _ = (
        Counter(collect_column(df, "doc_id")) for df in results.values()
    )
    assert filtered.keys() == {*range(200), 300, 301, 302, *range(1000, 1005), None}
    assert deduplicated == masked == Counter(filtered.keys() - {300, 301})
    assert collect_column(results["secret_scan"].filter("doc_id = 302"), "text")[
        0
    ].endswith(" <SECRET>")
    assert mixed.keys() <= masked.keys() and set(mixed.values()) == {1, 2}
    assert (
        Counter(n for n, _ in set(rows(results["packing"]["doc_id", "copy"]))) == mixed
    )


def test_all_stages_handle_empty_input(spark, tables):
    assert all(df.isEmpty() for df in run_stages(spark, documents([]), tables).values())


def test_pipeline_packs_stored_documents_into_nearly_full_sequences(spark, data):
    chunks = corpus_pipeline.run(spark, str(data / "sf0.001"))
    lengths = collect_column(chunks.groupBy("sequence_id").sum("length"), "sum(length)")
    assert max(lengths) <= 1024 and sum(lengths) > 0.95 * 1024 * len(lengths)
