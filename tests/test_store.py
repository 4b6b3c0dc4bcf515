"""Tests that incremental updates to a published store give the same results as a full rewrite."""

from collections import Counter

import pytest

from quadframes.jobs import graphs, records, updates
from quadframes.operators.updates import (
    adding,
    apply_update,
    build_delete_resources_update,
)
from quadframes.sources.buckets import BUCKET_BYTES_SETTING
from quadframes.sources.store import publish_store, publish_update, read_store
from quadframes.sources.tables import read_table
from tests.support import (
    collect_multiset,
    get_executed_plan,
    make_df,
    quad,
    quads,
    rows,
)


@pytest.fixture
def published(spark, data, tmp_path, configure):
    """Publish ``quads`` as a store with many small buckets and return the paths of all tables."""
    table_paths = {path.stem: str(path) for path in (data / "sf0.001").iterdir()}
    configure({BUCKET_BYTES_SETTING: "1"})
    publish_store(str(tmp_path), read_table(spark, table_paths, "quads").distinct())
    configure({BUCKET_BYTES_SETTING: str(2**30)})
    return table_paths | {"quads": str(tmp_path)}


def test_insert_rewrites_only_affected_buckets(spark, published):
    new_quads = [quad("x:s", "x:p", "x:a"), quad("x:s", "x:p", "x:b", g="x:g")]
    before = read_store(spark, published)
    result_df = publish_update(published["quads"], before, adding(quads(*new_quads)))
    after = read_store(spark, published)
    assert sorted(rows(result_df.filter("is_new").drop("is_new"))) == new_quads
    assert collect_multiset(after.quads) == collect_multiset(before.quads) + Counter(
        new_quads
    )
    old_dirs, new_dirs = (
        set(store.version.folders("quads")) for store in (before, after)
    )
    assert (len(old_dirs), len(old_dirs & new_dirs)) == (16, 14)
    assert len(new_dirs - set(after.version.folders("added"))) == 16
    assert collect_multiset(after.near_default_graph()) == collect_multiset(
        after.quads.filter("g IS NULL")
    )


def test_update_rebuckets_store_when_buckets_exceed_target_size(
    spark, published, configure
):
    configure({BUCKET_BYTES_SETTING: "1"})
    new_quad = quad("x:s", "x:p", "x:a")
    before = read_store(spark, published)
    result_df = publish_update(published["quads"], before, adding(quads(new_quad)))
    assert collect_multiset(result_df) == Counter(
        [(*new_quad, True), *((*old_quad, False) for old_quad in rows(before.quads))]
    )
    assert read_store(spark, published).version.tables["quads"]["buckets"] == 16


def test_update_to_different_path_writes_full_copy(spark, published, tmp_path):
    before = read_store(spark, published)
    result_df = publish_update(
        f"{tmp_path}/copy", before, adding(quads(("x:s", "x:p", "x:a")))
    )
    assert result_df.count() == before.quads.count() + 1
    assert all("/copy/" in path for path in result_df.inputFiles())


@pytest.mark.parametrize(
    "job",
    [
        updates.replace_graphs,
        updates.delete_where,
        records.upsert_records,
        graphs.merge_same_entities,
    ],
)
def test_job_output_matches_for_bucketed_and_unbucketed_input(
    spark, data, published, job
):
    expected_df = job(spark, str(data / "sf0.001"))
    assert collect_multiset(
        job(spark, published, published["quads"])
    ) == collect_multiset(expected_df)
    assert collect_multiset(read_table(spark, published, "quads")) == collect_multiset(
        expected_df.drop("is_new")
    )


def test_update_does_not_shuffle_unaffected_rows(spark, published, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    update = build_delete_resources_update(
        make_df("resource string", [("urn:x:person:0",)])
    )
    plan = get_executed_plan(
        apply_update(read_store(spark, published).quads, update, is_set=True)
    )
    passthrough_plan = plan.split("FileScan")[0]
    assert (
        passthrough_plan.count("LeftAnti") == 2 and "Exchange" not in passthrough_plan
    )
