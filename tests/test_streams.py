"""Streaming results match batch results regardless of arrival order, restarts and failures."""

import random
from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from quadframes.jobs import lookups, names, streams, streams_sql
from quadframes.sources import versions
from quadframes.sources.storage import StoragePath
from quadframes.sources.tables import BATCH_BYTES_SETTING, read_table, stream_table
from quadframes.streaming import alerts, commits, replies
from quadframes.streaming.batches import get_current_version
from tests.support import (
    make_arrow_table,
    assert_matches_sql,
    collect_column,
    folder_text,
    local_path,
    log_row,
    quad,
    response,
    rows,
    select_xml,
    write_tables,
)

A = quad("x:s", "x:p", "x:a")
B = quad("x:s", "x:p", "x:b", g="x:g")

# Jobs whose output table can be read directly, without post-processing.
OUTPUT_TABLE_BY_JOB = {
    streams.stream_new_triples: "triples",
    streams.stream_reply_errors: "hours",
    streams.stream_commits_to_store: "quads",
    streams.stream_maintained_view: "view",
}


def write_landing_file(base_dir, table_name, table):
    landing_dir = base_dir / f"{table_name}.parquet"
    landing_dir.mkdir(exist_ok=True)
    pq.write_table(table, landing_dir / f"{len(list(landing_dir.iterdir()))}.parquet")


@pytest.fixture(autouse=True)
def fold_folders_early(monkeypatch):
    monkeypatch.setattr(versions, "FOLDERS_PER_GENERATION", 2)


@pytest.mark.parametrize(
    ("job", "source"),
    [
        (streams.stream_bound_csv, "responses"),
        (streams.stream_new_triples, "responses"),
        (streams.stream_reply_errors, "responses"),
        (streams.stream_commits_to_store, "txn_log"),
        (streams.stream_maintained_view, "txn_log"),
        (streams.stream_open_transactions, "txn_log"),
        (streams.stream_standing_requests, "txn_log"),
    ],
)
def test_handles_out_of_order_and_duplicate_rows_across_runs(
    spark, data, tmp_path, job, source
):
    for name in ("quads", "requests"):
        pq.write_table(
            pq.read_table(data / "sf0.001" / f"{name}.parquet"),
            tmp_path / f"{name}.parquet",
        )
    table = pq.read_table(data / "sf0.01" / f"{source}.parquet")
    arrival_order = [*range(table.num_rows), *range(0, table.num_rows, 5)]
    random.Random(0).shuffle(arrival_order)
    for run in range(3):
        write_landing_file(tmp_path, source, table.take(arrival_order[run::3]))
        result_df = job(spark, str(tmp_path), f"{tmp_path}/out")
        if output_table := OUTPUT_TABLE_BY_JOB.get(job):
            result_df = read_table(
                spark, {output_table: f"{tmp_path}/out"}, output_table
            )
        assert_matches_sql(
            result_df, tmp_path, getattr(streams_sql, job.__name__.upper())
        )
    version = get_current_version(spark, f"{tmp_path}/out")
    if "changes" in version.tables:
        assert_matches_sql(
            commits.read_active_rows(version), tmp_path, streams_sql.STREAM_COMMITS
        )


def test_store_applies_complete_transactions_and_reverts_invalidated_commits(
    spark, tmp_path
):
    tables = write_tables(tmp_path, quads=[A])

    def ingest_and_read_store(*log):
        write_landing_file(tmp_path, "txn_log", make_arrow_table("txn_log", log))
        return set(
            rows(streams.stream_commits_to_store(spark, tables, f"{tmp_path}/out"))
        )

    assert ingest_and_read_store(
        log_row(19, "t", "commit", n_changes=2), log_row(11, "t", "remove", A)
    ) == {A}
    assert ingest_and_read_store(
        log_row(12, "t", "add", B), log_row(11, "t", "remove", A)
    ) == {B}
    assert ingest_and_read_store(log_row(15, "t", "rollback")) == {A}
    assert ingest_and_read_store(
        log_row(1, "early", "add", B), log_row(2, "early", "commit", n_changes=1)
    ) == {A, B}
    assert ingest_and_read_store(log_row(13, "t", "commit", n_changes=2)) == {B}


def test_live_store_matches_snapshot_before_first_commit(spark, tmp_path):
    tables = write_tables(tmp_path, quads=[A, A, B])
    output = f"{tmp_path}/out"
    (tmp_path / "txn_log.parquet").mkdir()
    assert sorted(rows(streams.stream_commits_to_store(spark, tables, output))) == [
        A,
        B,
    ]
    assert rows(lookups.select_bound(spark, {"quads": output}, c=None)) == [A[:3]]


def test_late_duplicate_does_not_read_stored_statements(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(versions, "FOLDERS_PER_GENERATION", 8)
    monkeypatch.setattr(commits, "MOST_NAMED_BATCHES", 1)
    log = [log_row(1, "t", "add", A), log_row(2, "t", "commit", n_changes=1)]
    log += [log_row(3, "u", "add", B)]

    def run_stream(*log_rows):
        write_landing_file(tmp_path, "txn_log", make_arrow_table("txn_log", log_rows))
        return streams.stream_commits(spark, str(tmp_path), f"{tmp_path}/out")

    run_stream(*log)
    first_version = get_current_version(spark, f"{tmp_path}/out")
    assert collect_column(first_version.read("held"), "seq") == [3]
    folders = map(
        local_path, first_version.folders("changes") + first_version.folders("held")
    )
    contents = {
        path: path.read_bytes()
        for folder in folders
        for path in folder.glob("*.parquet")
    }
    for path in contents:
        path.write_text("made unreadable for the test")
    run_stream(log[0])
    for path, content in contents.items():
        path.write_bytes(content)
    assert sorted(
        collect_column(run_stream(log_row(4, "u", "commit", n_changes=1)), "seq")
    ) == [1, 3]


def test_view_drops_organisation_without_matches_and_restores_it_on_rollback(
    spark, tmp_path
):
    employer_quad = quad("x:al", names.EMPLOYER, "x:org")
    creator_quads = [
        quad("x:work", names.CREATOR, "x:al", g=graph) for graph in (None, "x:g")
    ]
    tables = write_tables(tmp_path, quads=[employer_quad, *creator_quads])

    def ingest_and_read_view(*log):
        write_landing_file(tmp_path, "txn_log", make_arrow_table("txn_log", log))
        return rows(streams.stream_maintained_view(spark, tables, f"{tmp_path}/out"))

    changes = [
        ("remove", creator_quads[0]),
        ("remove", employer_quad),
        ("add", quad(*employer_quad[:2], "x:new")),
    ]
    log = [log_row(n, "t", *change) for n, change in enumerate(changes)]
    assert ingest_and_read_view(*log, log_row(9, "t", "commit", n_changes=3)) == [
        ("x:new", 1, 1)
    ]
    assert ingest_and_read_view(log_row(8, "t", "rollback")) == [("x:org", 1, 1)]


def test_late_transaction_end_retracts_alert(spark, tmp_path):
    def ingest_and_read_alerts(*log):
        write_landing_file(tmp_path, "txn_log", make_arrow_table("txn_log", log))
        source_df = stream_table(spark, str(tmp_path), "txn_log")
        alerts.monitor_open_transactions(
            source_df, timedelta(hours=1), f"{tmp_path}/out"
        ).awaitTermination()
        return collect_column(
            get_current_version(spark, f"{tmp_path}/out").read("alerts"), "txn"
        )

    assert (
        ingest_and_read_alerts(
            log_row(1, "quiet", "add", A, at=0), log_row(3, "busy", "noop", at=60)
        )
        == []
    )
    assert ingest_and_read_alerts(log_row(4, "busy", "commit", at=61)) == ["quiet"]
    assert ingest_and_read_alerts(log_row(2, "quiet", "rollback", at=1)) == []


@pytest.mark.parametrize(
    "published", [False, True], ids=["before publishing", "after publishing"]
)
def test_output_is_exactly_once_after_mid_batch_crash(
    spark, tmp_path, monkeypatch, published
):
    body = select_xml("v", [("v", "<literal>a,b</literal>")])
    output = f"{tmp_path}/out"

    def run_stream(*responses):
        write_landing_file(
            tmp_path, "responses", make_arrow_table("responses", responses)
        )
        source_df = stream_table(spark, str(tmp_path), "responses")
        replies.export_bound_csv(source_df, ["v"], {}, output).awaitTermination()

    def simulate_crash(path, text, original_create_text=StoragePath.create_text):
        if published:
            original_create_text(path, text)
        raise OSError("a crash that the test made up")

    with monkeypatch.context() as patched, pytest.raises(StreamingQueryException):
        patched.setattr(StoragePath, "create_text", simulate_crash)
        run_stream(response(1, body), response(2, "", status=503))
    run_stream(response(1, body), response(3, body))
    version = get_current_version(spark, output)
    assert sorted(collect_column(version.read("lines"), "doc_id")) == [1, 3]
    assert "".join(map(folder_text, version.folders("csv"))) == '"a,b"\r\n' * 2
    assert collect_column(version.read("rejects"), "doc_id") == [2]


def test_running_stream_publishes_one_version_per_batch(spark, tmp_path, configure):
    configure({BATCH_BYTES_SETTING: "1"})
    for doc_id, status in [(1, 200), (2, 204), (1, 200)]:
        write_landing_file(
            tmp_path,
            "responses",
            make_arrow_table("responses", [response(doc_id, "", status)] * 2),
        )
    source_df = stream_table(spark, str(tmp_path), "responses")
    output = f"{tmp_path}/out"
    query = replies.track_health(source_df, output, every="100 milliseconds")
    query.processAllAvailable()
    query.stop()
    hourly_dfs = (
        versions.open_version(spark, output, n).read("hours") for n in (1, 2, 3)
    )
    assert [rows(df.select("replies", "failures")) for df in hourly_dfs] == [
        [(1, 0)],
        [(2, 1)],
        [(2, 1)],
    ]


def test_redelivered_result_files_add_no_rows(spark, data, tmp_path):
    streams.stream_result_files(
        spark, str(data / "sf0.001"), str(tmp_path), deliveries=3
    )
    rerun_df = streams.stream_result_files(
        spark, str(data / "sf0.001"), str(tmp_path), deliveries=1
    )
    assert_matches_sql(rerun_df, data / "sf0.001", streams_sql.STREAM_RESULT_FILES)


def test_small_result_files_are_coalesced(spark, configure, tmp_path):
    configure({"spark.sql.files.minPartitionNum": "2"})
    body = select_xml("a", [("a", "<uri>x:a</uri>")])
    tables = write_tables(tmp_path, responses=[response(n, body) for n in range(300)])
    result_df = streams.stream_result_files(
        spark, tables, f"{tmp_path}/out", deliveries=1
    )
    assert sorted(collect_column(result_df, "doc_id")) == list(range(300))
    assert len(result_df.inputFiles()) <= 3
    assert spark.conf.get("spark.sql.files.openCostInBytes", None) is None
