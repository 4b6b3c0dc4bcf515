import pytest
from pyspark.sql import functions as F

from quadframes.cli import main
from quadframes.jobs import names
from quadframes.sources import versions
from quadframes.sources.text_files import write_documents
from quadframes.sources.versions import (
    latest_version,
    open_version,
    publish,
    publish_table,
)
from tests.support import collect_column, make_df, quad, rows, write_tables


def numbers(*values):
    return make_df("n bigint", zip(values))


def test_failed_run_publishes_nothing_and_older_versions_are_retained(spark, tmp_path):
    root = str(tmp_path)
    assert latest_version(spark, root) is None
    publish_table(root, "a", numbers(1))
    with pytest.raises(RuntimeError), publish(spark, root) as draft:
        draft.write("a", numbers(2))
        raise RuntimeError("stopped")
    assert rows(latest_version(spark, root).read("a")) == [(1,)]
    publish_table(root, "a", numbers(3))
    assert rows(latest_version(spark, root).read("a")) == [(3,)]
    assert rows(open_version(spark, root, 1).read("a")) == [(1,)]


def test_finds_latest_version_regardless_of_version_count(spark, tmp_path):
    for version_number in range(1, 19):
        with publish(spark, str(tmp_path)) as draft:
            draft.notes["n"] = version_number
        assert latest_version(spark, str(tmp_path)).notes == {"n": version_number}


def test_publish_fails_on_concurrent_write_conflict(spark, tmp_path):
    with pytest.raises(FileExistsError), publish(spark, str(tmp_path)):
        publish_table(str(tmp_path), "a", numbers(1))
    assert rows(latest_version(spark, str(tmp_path)).read("a")) == [(1,)]


def test_split_writes_multiple_tables_in_one_pass(spark):
    df = make_df("n int, text string", [(1, "a"), (2, "b")])
    with publish(spark, None) as draft:
        destination = F.when(F.col("n") == 1, "odd").otherwise("even")
        split_dfs = draft.split(
            df, destination, odd=["n"], even=["text", "n"], none=["n"]
        )
    assert list(map(rows, split_dfs)) == [[(1,)], [("b", 2)], []]


def test_appended_folders_are_compacted_at_threshold(spark, monkeypatch):
    monkeypatch.setattr(versions, "FOLDERS_PER_GENERATION", 2)
    with publish(spark, None) as draft:
        for _ in range(5):
            draft.append("sums", numbers(1), lambda df: df.agg(F.sum("n").alias("n")))
    assert sorted(collect_column(draft.read("sums"), "n")) == [1, 4]


def test_document_names_are_escaped_to_prevent_path_traversal(tmp_path):
    folder = tmp_path / "a folder"
    documents_df = make_df(
        "name string, text string", [("../up.gz", "é\r\n"), ("empty", "")]
    )
    assert write_documents(documents_df, F.col("name"), F.col("text"), str(folder)) == 2
    written_files = {path.name: path.read_bytes() for path in folder.iterdir()}
    assert written_files == {"..%2Fup.gz": "é\r\n".encode(), "empty": b""}


def test_cli_jobs_can_be_chained_through_versioned_store(spark, tmp_path, capsys):
    statements = [
        quad("x:work", names.CREATOR, "x:al"),
        quad("x:al", names.EMPLOYER, "x:org"),
    ]
    tables = write_tables(tmp_path, quads=statements)
    store_path = f"{tmp_path}/store"
    main(["insert_where", "--tables", tables, "--output", store_path, "--graph", "x:g"])
    main(
        [
            "insert_where",
            "--table",
            f"quads={store_path}",
            "--output",
            store_path,
            "--graph",
            "x:g",
        ]
    )
    assert [
        open_version(spark, store_path, n).read("added").count() for n in (1, 2)
    ] == [1, 0]
    store_df = latest_version(spark, store_path).read("quads")
    assert (store_df.count(), store_df.columns) == (
        3,
        ["s", "p", "o", "dt", "lang", "g"],
    )
    main(
        ["select_bound", "--table", f"quads={store_path}", "--a", "x:al", "--c", "null"]
    )
    assert "|x:al|urn:x:p:employer|x:org|" in capsys.readouterr().out
    main(
        [
            "distinct_terms",
            "--table",
            f"quads={store_path}",
            "--output",
            f"{tmp_path}/terms",
        ]
    )
    assert latest_version(spark, f"{tmp_path}/terms").read("result").count() == 3
    with pytest.raises(SystemExit, match="the job reads quads"):
        main(["distinct_terms"])
