import random
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quadframes.jobs import transactions as transaction_jobs
from quadframes.jobs import updates as jobs
from quadframes.operators import calls, transactions, updates
from quadframes.plans import pruning
from quadframes.sources.tables import SCHEMAS
from quadframes.sources.versions import latest_version
from quadframes.vocabulary import XSD_INT, XSD_STRING
from tests.support import (
    collect_multiset,
    collect_column,
    make_df,
    log_row,
    timestamp_at_minute,
    quad,
    quads,
    rows,
    write_tables,
)

A = quad("x:entity", "x:text", "bla", XSD_STRING)
B = quad("x:entity", "x:count", "5", XSD_INT)
GRAPHS = (None, "x:g", "x:h")
QUAD_POOL = [
    quad("x:s", "x:p", f"x:{n}", g=graph) for n in range(3) for graph in GRAPHS
]


def within(statement, graph):
    return *statement[:5], graph


def test_add_is_set_union():
    assert collect_multiset(updates.add(quads(A, A), quads(A, B, B))) == {
        (*A, False): 1,
        (*B, True): 1,
    }


def test_explicit_graphs_override_statement_graph():
    added_df = updates.add_to_graphs(
        quads(A), quads(within(A, "x:own")), ["x:g", "_:b", "x:g"]
    )
    assert Counter(collect_column(added_df, "g")) == {
        None: 1,
        "x:g": 1,
        "urn:nodeid:b": 1,
    }
    assert set(collect_column(updates.remove(added_df, quads(A), ["_:b"]), "g")) == {
        None,
        "x:g",
    }
    assert set(collect_column(updates.remove(added_df, quads(A, B)), "g")) == {
        "x:g",
        "urn:nodeid:b",
    }


def test_clear_graphs():
    store_df = quads(*(within(A, graph) for graph in GRAPHS))
    assert set(collect_column(updates.clear(store_df, "x:g", "x:unknown"), "g")) == {
        None,
        "x:h",
    }
    assert set(collect_column(updates.clear(store_df, None), "g")) == {"x:g", "x:h"}
    assert rows(updates.clear(store_df)) == []
    with pytest.raises(ValueError, match="blank node"):
        updates.clear(store_df, "_:g")


@settings(max_examples=6, deadline=None, database=None)
@given(
    st.sets(st.sampled_from(QUAD_POOL)),
    st.lists(
        st.tuples(st.sampled_from(["add", "remove"]), st.sampled_from(QUAD_POOL)),
        min_size=10,
    ),
)
def test_batched_changes_match_sequential_application(initial_quads, changes):
    expected = set(initial_quads)
    for op, statement in changes:
        (expected.add if op == "add" else expected.discard)(statement)
    change_rows = [(seq, op, *statement) for seq, (op, statement) in enumerate(changes)]
    changes_df = make_df(
        f"seq int, op string, {SCHEMAS['quads']}", reversed(change_rows)
    )
    assert collect_multiset(
        updates.apply_changes(quads(*initial_quads), changes_df)
    ) == Counter(expected)


@pytest.mark.parametrize("small", [0, 100], ids=["large update", "small update"])
def test_is_set_flag_gives_same_results_for_deduplicated_store(monkeypatch, small):
    monkeypatch.setattr(pruning, "MOST_HASHES", small)
    store_df = quads(*QUAD_POOL[:6])
    batch_df = quads(*QUAD_POOL[4:], *QUAD_POOL[4:])
    patch_df = updates.diff(store_df, batch_df)
    for update, changes_df in {
        updates.add: batch_df,
        updates.remove: batch_df,
        updates.apply_patch: patch_df,
    }.items():
        assert collect_multiset(
            update(store_df, changes_df, is_set=True)
        ) == collect_multiset(update(store_df, changes_df))


@pytest.mark.parametrize(
    "job",
    [jobs.apply_update_calls, jobs.clear_graphs, transaction_jobs.replay_transactions],
)
def test_job_is_idempotent(spark, data, tmp_path, job):
    tables = {path.stem: str(path) for path in (data / "sf0.001").iterdir()}
    first_run_df = job(spark, tables, str(tmp_path))
    assert collect_multiset(
        job(spark, tables | {"quads": str(tmp_path)}, str(tmp_path))
    ) == collect_multiset(first_run_df)


def test_applying_diff_produces_target_store():
    old_df = quads(*QUAD_POOL[:6])
    new_df = quads(*QUAD_POOL[4:])
    assert collect_multiset(
        updates.apply_patch(old_df, updates.diff(old_df, new_df))
    ) == Counter(QUAD_POOL[4:])


@pytest.mark.parametrize("seed", range(4))
def test_batched_calls_match_sequential_execution(seed):
    rng, call_rows, statement_rows, expected = (
        random.Random(seed),
        [],
        [],
        set(QUAD_POOL[::2]),
    )
    for i in range(10):
        call_id = i % 2 - i // 2 * 2
        op = rng.choice(["add", "add", "add", "remove", "clear", "noop"])
        graphs = rng.sample(GRAPHS if op == "clear" else GRAPHS[1:], rng.randint(0, 1))
        statements = rng.sample(QUAD_POOL, 2)
        call_rows.append(
            (call_id, timestamp_at_minute(i // 2), op, graphs or rng.choice([None, []]))
        )
        statement_rows += [
            (call_id, pos, *statement) for pos, statement in enumerate(statements)
        ]
        target_quads = {
            within(row, graph) for row in statements for graph in graphs or [row[5]]
        }
        if op == "add":
            expected |= target_quads
        elif op == "remove":
            expected -= target_quads
        elif op == "clear":
            expected = {row for row in expected if graphs and row[5] not in graphs}
    call_dfs = make_df("update_calls", call_rows), make_df(
        "call_statements", statement_rows
    )
    assert collect_multiset(
        calls.apply_calls(quads(*QUAD_POOL[::2]), *call_dfs)
    ) == Counter(expected)


def test_failed_call_has_no_effect_and_is_fully_quarantined(spark, tmp_path):
    cases = [
        ("add", [], [B, quad("x:s", "x:p", None)], "missing_term"),
        ("add", [], [B, within(B, "no graph")], "invalid_iri"),
        ("add", ["x:g", None], [B], "null_graph"),
        ("remove", ["a b"], [], "invalid_graph"),
        ("clear", [None, "_:g"], [], "blank_graph"),
        ("add", ["x:g"], [within(A, "no graph")], None),
    ]
    statement_rows = [
        (n, pos, *row)
        for n, case in enumerate(cases)
        for pos, row in enumerate(case[2])
    ]
    tables = write_tables(
        tmp_path,
        quads=[A],
        update_calls=[
            (n, timestamp_at_minute(n), op, graphs)
            for n, (op, graphs, *_) in enumerate(cases)
        ],
        call_statements=[*statement_rows, (99, 0, *B)],
    )
    assert set(rows(jobs.apply_update_calls(spark, tables, f"{tmp_path}/out"))) == {
        A,
        within(A, "x:g"),
    }
    version = latest_version(spark, f"{tmp_path}/out")
    reasons = dict(rows(version.read("failed_calls").select("call_id", "reason")))
    assert reasons == {n: reason for n, (*_, reason) in enumerate(cases) if reason}
    assert collect_multiset(version.read("failed_statements")) == Counter(
        statement_rows[:-1]
    )
    assert collect_column(version.read("orphan_statements"), "call_id") == [99]


def test_changes_are_visible_only_after_commit():
    steps = [
        ("rolled back", "add", A, 0),
        ("rolled back", "add", B, 0),
        ("rolled back", "rollback", None, 0),
        ("adding", "add", A, 0),
        ("adding", "add", B, 0),
        ("adding", "commit", None, 2),
        ("removing", "remove", A, 2),
        ("removing", "commit", None, 1),
        ("rolled back", "commit", None, 1),
        ("adding", "remove", B, 1),
        ("adding", "commit", None, 1),
    ]
    log_df = make_df(
        "txn_log",
        [
            log_row(n, txn, op, statement or (None,) * 6)
            for n, (txn, op, statement, _) in enumerate(steps)
        ],
    )
    actual_counts = [
        transactions.replay_log(quads(), log_df, as_of=n).count()
        for n in range(len(steps))
    ]
    assert actual_counts == [expected_count for *_, expected_count in steps]


def test_commit_order_takes_precedence_over_change_order(spark, tmp_path):
    log = [
        log_row(1, "slow", "add", A),
        log_row(2, "fast", "remove", A),
        log_row(3, "fast", "commit"),
    ]
    log += [log_row(4, "slow", "commit"), log_row(5, "undone", "rollback")]
    tables = write_tables(tmp_path, quads=[], txn_log=log)
    assert rows(
        transaction_jobs.replay_transactions(spark, tables, f"{tmp_path}/out")
    ) == [A]
    assert latest_version(spark, f"{tmp_path}/out").notes["last_commit_seq"] == 4
    assert (
        rows(
            transaction_jobs.snapshot_as_of(spark, tables, moment="2024-03-01T00:03:00")
        )
        == []
    )
    conflicts_df = transaction_jobs.find_write_conflicts(spark, tables)
    assert rows(conflicts_df) == [("slow", *A, "add", "fast", "remove")]


def test_statement_history_across_many_partitions(configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = random.Random(3)
    log = []
    periods = []
    is_present = True
    valid_from = None
    for n in range(0, 900, 3):
        op = rng.choice(["add", "remove"]) if n % 450 < 150 else "add"
        log += [
            log_row(n, str(n), "remove", A),
            log_row(n + 1, str(n), op, A),
            log_row(n + 2, str(n), "commit"),
        ]
        if is_present and op == "remove":
            periods.append((*A, valid_from, n + 2))
        elif not is_present:
            valid_from = n + 2
        is_present = op == "add"
    periods += [(*A, valid_from, None), (*B, None, None)]
    assert collect_multiset(
        transactions.history(quads(A, B, B), make_df("txn_log", log))
    ) == Counter(periods)
