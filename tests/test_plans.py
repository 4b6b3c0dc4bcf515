"""Tests for the query plan properties that the design relies on at scale."""

import random
from collections import Counter
from itertools import accumulate, combinations
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from quadframes.jobs import analyses, lookups, quality, transactions
from quadframes.operators import joins, requests, updates
from quadframes.operators.transactions import get_committed_changes
from quadframes.plans import lineage, numbering, skew
from tests.support import (
    collect_column,
    get_executed_plan,
    make_df,
    local_path,
    quads,
    rows,
)


@pytest.fixture
def many_partitions(configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


@pytest.fixture
def hot(spark, configure):
    """Return a DataFrame where half the rows share a key, with the AQE skew threshold set to 8 KB."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
        }
    )
    return spark.range(0, 40_000, 1, 8).selectExpr(
        "string(if(id % 2 = 0, 0, id % 999)) AS key", "id"
    )


def test_join_with_aggregate_uses_skew_join(hot):
    counts_df = hot.groupBy("key").count()
    assert "skew=true" not in get_executed_plan(hot.join(counts_df, "key"))
    assert "skew=true" in get_executed_plan(
        hot.join(skew.prepare_for_skew_join(counts_df), "key")
    )
    assert "skew=true" in get_executed_plan(
        skew.join_aggregate(hot, counts_df, ["key"], "left")
    )


def test_optional_uses_skew_join_for_skewed_right_side(spark, hot):
    left_df = spark.range(2000).selectExpr("string(id) AS key")
    assert "skew=true" in get_executed_plan(joins.optional(left_df, hot))


def test_bind_each_distributes_hot_subject_across_partitions(
    spark, configure, monkeypatch
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(requests, "ANSWERS_PER_LANE", 20_000)
    subject_expr = "if(id < 1000, 'hot', string(id)) AS a"
    solutions_df = spark.range(2000).selectExpr(subject_expr, "string(id) AS b")
    parameters_df = spark.range(2001).selectExpr(
        "id AS request_id", "if(id > 0, 'hot', '1500') AS a"
    )
    result_df = requests.bind_each(solutions_df, parameters_df)
    partition_sizes = collect_column(
        result_df.groupBy(F.spark_partition_id()).count(), "count"
    )
    assert (
        sum(partition_sizes) == 2000 * 1000 + 1
        and max(partition_sizes) < sum(partition_sizes) / 5
    )


def test_generates_all_group_pairs_across_salt_buckets(spark, monkeypatch):
    monkeypatch.setattr(skew, "MEMBERS_PER_LANE", 7)
    members_df = spark.range(41).selectExpr("id", "int(id / 40) AS block")
    pairs = rows(skew.generate_group_pairs(members_df, "block", "id"))
    assert sorted(pairs) == list(combinations(range(40), 2))


def test_salted_join_limits_partition_size_for_hot_key(spark, monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 1000)
    facts_df = spark.range(10_000).selectExpr("id", "if(id < 8000, 0, id) AS key")
    lookup_df = spark.range(9000).selectExpr("id AS key", "-id AS value")
    joined_df = skew.salted_join(
        facts_df, lookup_df, ["key"], skew.measure_key_skew(facts_df, "key"), "left"
    )
    rows_with_partition = rows(joined_df.withColumn("task", F.spark_partition_id()))
    assert Counter(row[:3] for row in rows_with_partition) == Counter(
        rows(facts_df.join(lookup_df, "key", "left"))
    )
    assert max(Counter(row[3] for row in rows_with_partition).values()) < 2000


def test_large_transaction_uses_skew_join(hot):
    quad_exprs = [
        f"string(id) AS {name}" for name in ("s", "p", "o", "dt", "lang", "g")
    ]
    log_df = hot.selectExpr(
        "id AS seq",
        "key AS txn",
        "if(id > 39000, 'commit', 'add') AS op",
        "1 AS n_changes",
        *quad_exprs,
    )
    assert "skew=true" in get_executed_plan(get_committed_changes(log_df))


@pytest.mark.usefixtures("many_partitions")
def test_preceding_max_propagates_across_partitions():
    rng = random.Random(0)
    records = []
    max_by_key = {}
    expected = []
    for seq in range(600):
        key = rng.choice([None, None, "a", "hot", "hot", "hot", str(seq)])
        value = rng.randrange(1000) if rng.random() < 0.05 else None
        records.append((key, seq, value))
        expected.append(max_by_key.get(key))
        if value is not None:
            max_by_key[key] = max(value, max_by_key.get(key, 0))
    result_df = skew.add_preceding_max(
        make_df("key string, n int, v int", records), ["key"], "n", F.col("v"), "best"
    )
    assert collect_column(result_df.orderBy("n"), "best") == expected


@pytest.mark.usefixtures("many_partitions")
def test_concat_in_parts_splits_only_large_groups():
    records = [("hot", n, str(n)) for n in range(500, 0, -1)] + [
        ("cold", 2, ""),
        ("cold", 1, "a"),
    ]
    df = make_df("key string, n int, text string", records)
    large_groups = skew.find_large_groups(df, ["key"], F.length("text"), most=1000)
    parts_df = skew.concat_in_parts(df, ["key"], ["n"], large_groups, ";")
    assert collect_column(parts_df.filter("key = 'cold'"), "part") == [0]
    assert parts_df.filter("key = 'hot'").count() == 8
    text_by_key = dict(rows(skew.merge_parts(parts_df, ["key"], "all", ";")))
    assert text_by_key == {"cold": "a;", "hot": ";".join(map(str, range(1, 501)))}


@pytest.mark.usefixtures("many_partitions")
def test_row_index_and_running_total_span_all_partitions(spark):
    sorted_df = spark.range(1, 301).orderBy(F.desc("id"))
    indexed_df, count = numbering.add_row_index(sorted_df, "position")
    assert (sorted(rows(indexed_df)), count) == (
        list(enumerate(range(300, 0, -1))),
        300,
    )
    running_total_df, total = numbering.add_running_total(sorted_df, "id", "before")
    assert [*sorted(collect_column(running_total_df, "before")), total] == list(
        accumulate(range(300, 0, -1), initial=0)
    )


@pytest.mark.usefixtures("many_partitions")
def test_reading_files_in_name_order_preserves_sort_order(spark, data):
    files = sorted(analyses.order_all_terms(spark, str(data / "sf0.001")).inputFiles())
    positions = [
        position
        for path in files
        for position in collect_column(spark.read.parquet(path), "position")
    ]
    assert len(files) > 1 and positions == list(range(len(positions)))


def test_small_update_does_not_shuffle_unaffected_rows(spark, data):
    store_df = spark.read.parquet(str(data / "sf0.001" / "quads.parquet"))
    plan = get_executed_plan(
        updates.add(store_df, quads(("x:s", "x:p", "x:o")), is_set=True)
    )
    aggregate_plan, passthrough_plan = plan.split("LeftAnti")
    assert (
        "hashpartitioning" in aggregate_plan
        and "hashpartitioning" not in passthrough_plan
    )


def test_bindings_are_pushed_down_to_scan(spark, data, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    pushed_filters = get_executed_plan(
        lookups.select_bound(spark, str(data / "sf0.001"))
    ).split("PushedFilters")[1]
    assert (
        "EqualTo(o,urn:x:person:0)" in pushed_filters and "IsNull(g)" in pushed_filters
    )


def test_each_ask_query_uses_filter_pushdown_and_limit_one(spark, data, configure):
    configure(
        {
            "spark.sql.maxMetadataStringLength": "1000",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    plan = get_executed_plan(lookups.ask_bound(spark, str(data / "sf0.001")))
    assert "EqualTo(p,urn:x:p:likes)" in plan and "EqualTo(o,not existing)" in plan
    assert plan.count("LocalLimit 1") == len(lookups.HEALTH_CHECK_BINDINGS)


@pytest.mark.parametrize(
    "job",
    [
        analyses.join_on_unbound,
        analyses.join_cycle,
        analyses.minus_patterns,
        analyses.top_per_group,
        quality.decode_literals,
        transactions.audit_transactions,
        transactions.snapshot_as_of,
    ],
)
def test_job_plan_avoids_expensive_operators(spark, data, job):
    plan = get_executed_plan(job(spark, str(data / "sf0.001")))
    assert not [
        operator
        for operator in (
            "NestedLoop",
            "Cartesian",
            "Window",
            "Python",
            "SinglePartition",
        )
        if operator in plan
    ]


def test_temp_table_scope_deletes_tables_unless_kept(spark):
    with lineage.TempTableScope() as scope:
        temp_df = scope.save(spark.range(3))
        result_df = scope.keep(scope.save(spark.range(2)))
    assert not local_path(temp_df.inputFiles()[0]).exists()
    assert (
        local_path(lineage.get_checkpoint_dir(spark))
        in local_path(result_df.inputFiles()[0]).parents
    )
    assert result_df.count() == 2


def test_checkpoint_dir_is_required_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        lineage.get_checkpoint_dir(cluster_session)
