import csv
import io
import json
from collections import Counter, defaultdict

import pytest
from pyspark.errors import SparkRuntimeException

from quadframes.jobs import common_sql
from quadframes.jobs import exports as jobs
from quadframes.jobs.updates import import_dump_lines, import_nquads
from quadframes.operators import dictionary, scripts
from quadframes.plans import skew
from quadframes.plans.lineage import materialize
from quadframes.sources.storage import StoragePath
from quadframes.sources.versions import latest_version
from quadframes.vocabulary import RDF_LANG_STRING, XSD_STRING
from tests.support import (
    collect_multiset,
    collect_column,
    connect_duckdb,
    get_executed_plan,
    folder_text,
    local_path,
    log_row,
    timestamp_at_minute,
    quad,
    quads,
    rows,
    write_tables,
)

LINK = quad("x:s", "x:p", "x:o")
LINE = "<x:s> <x:p> <x:o> . \n"


def test_statement_lines_escape_literals_and_quarantine_invalid_iris(spark, tmp_path):
    invalid_quad = quad("x:s", "x:p", "x:a>b")
    store = [
        quad("_:b", "x:p", "\\\t\n\r\b\f\"' é", XSD_STRING),
        quad("x:s", "x:p", "_:a", RDF_LANG_STRING, "fr"),
        invalid_quad,
    ]
    jobs.export_statement_lines(
        spark, write_tables(tmp_path, quads=store), f"{tmp_path}/out"
    )
    version = latest_version(spark, f"{tmp_path}/out")
    assert sorted(folder_text(*version.folders("text")).splitlines(keepends=True)) == [
        '<x:s> <x:p> "_:a"@fr . \n',
        rf"""_:b <x:p> "\\\t\n\r\b\f\"\' é"^^<{XSD_STRING}> . """ + "\n",
    ]
    assert rows(version.read("invalid")) == [invalid_quad]


@pytest.mark.parametrize("texts", [[], ["a\nb", "c\r\nd", ' "e", ', "#f", "\\", ""]])
def test_csv_part_files_concatenate_into_one_document(
    spark, tmp_path, configure, texts
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    store = [quad("x:s", "x:p", text, XSD_STRING) for text in texts] + [
        quad(*LINK[:3], g="x:g")
    ]
    jobs.select_to_csv(spark, write_tables(tmp_path, quads=store), f"{tmp_path}/out")
    document = folder_text(*latest_version(spark, f"{tmp_path}/out").folders("csv"))
    header, *records = csv.reader(io.StringIO(document, newline=""))
    assert header == ["a", "b", "c"] and document.endswith("\r\n")
    assert sorted(records) == sorted(["x:s", "x:p", text] for text in texts)


def test_exports_default_graph_as_json(spark, tmp_path):
    store = [
        quad("_:b", "x:p", "1\n", "x:dt"),
        quad("_:b", "x:p", "1\n", "x:dt"),
        quad(*LINK[:3], g="x:g"),
    ]
    (text,) = collect_column(
        jobs.select_to_json(spark, write_tables(tmp_path, quads=store)), "json"
    )
    assert json.loads(text) == {
        "a": {"type": "bnode", "value": "b"},
        "b": {"type": "uri", "value": "x:p"},
        "c": {"type": "literal", "value": "1\n", "datatype": "x:dt"},
    }


def test_exports_update_calls_as_scripts(spark, tmp_path):
    calls = [
        ("add", None),
        ("remove", ["_:g", "x:h"]),
        ("add", ["x:h"]),
        ("remove", []),
        ("clear", []),
    ]
    statements = [
        (0, 10, *LINK),
        (0, 10, *LINK),
        (0, 9, *LINK[:5], "_:own"),
        (1, 0, *LINK[:5], "x:own"),
    ]
    input_dir = write_tables(
        tmp_path,
        update_calls=[
            (n, timestamp_at_minute(n), *call) for n, call in enumerate(calls)
        ],
        call_statements=[*statements, (3, 0, *quad("_:b", "x:p", "x:o"))],
    )
    expected = {
        0: f"INSERT DATA \n{{ \n    GRAPH <urn:nodeid:own> {{ \n{LINE}    }}\n{LINE}}}",
        1: f"DELETE DATA \n{{ \n    GRAPH <urn:nodeid:g> {{ \n{LINE} }} \n"
        f"    GRAPH <x:h> {{ \n{LINE} }} \n}}",
        2: "INSERT DATA \n{ \n    GRAPH <x:h> { \n } \n}",
    }
    result_df = jobs.export_update_scripts(
        spark, input_dir, f"{tmp_path}/out", files=True
    )
    assert dict(rows(result_df)) == expected
    version = latest_version(spark, f"{tmp_path}/out")
    files = local_path(*version.folders("files")).iterdir()
    assert {int(path.stem): path.read_text() for path in files} == expected
    assert rows(version.read("failed_calls")) == [(3, "removes_blank_node")]


def test_single_part_and_multipart_scripts_round_trip(
    spark, tmp_path, configure, monkeypatch
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    monkeypatch.setattr(skew, "WHOLE_TEXT_BYTES", 1000)
    sizes = {1: 300, 2: 2}
    input_dir = write_tables(
        tmp_path,
        update_calls=[
            (call_id, timestamp_at_minute(0), "add", None) for call_id in sizes
        ],
        call_statements=[
            (call_id, n, *quad("x:s", "x:p", f"x:{n}"))
            for call_id in sizes
            for n in range(sizes[call_id])
        ],
    )
    expected = {
        call_id: "INSERT DATA \n{ \n"
        + "".join(f"<x:s> <x:p> <x:{n}> . \n" for n in range(size))
        + "}"
        for call_id, size in sizes.items()
    }
    result_df = jobs.export_update_scripts(
        spark, input_dir, f"{tmp_path}/out", files=True
    )
    version = latest_version(spark, f"{tmp_path}/out")
    reassembled = defaultdict(str)
    parts = sorted(rows(version.read("scripts")))
    for call_id, _, text in parts:
        reassembled[call_id] += text
    folder = local_path(*version.folders("files"))
    files = {path.name: path.read_text() for path in folder.iterdir()}
    assert len(parts) > 2 and dict(rows(result_df)) == reassembled == expected
    assert files == {f"{call_id}.ru": script for call_id, script in expected.items()}
    single_part_plan, _ = get_executed_plan(result_df).split("Aggregate", 1)
    assert "FileScan" in single_part_plan and "Exchange" not in single_part_plan


def test_quads_to_lines_wraps_named_graphs_in_graph_clause():
    lines_df = scripts.quads_to_lines(quads(LINK, (*LINK[:5], "_:g")), with_graph=True)
    assert collect_column(lines_df, "line") == [
        LINE,
        f"    GRAPH <urn:nodeid:g> {{ \n{LINE}    }}\n",
    ]


def test_transaction_scripts_are_saved_in_commit_order(spark, tmp_path):
    log = [
        log_row(1, "a", "add", LINK),
        log_row(2, "a", "remove", LINK),
        log_row(3, "b", "add", LINK),
    ]
    log += [
        log_row(9, "b", "commit"),
        log_row(10, "a", "commit"),
        log_row(11, "empty", "commit"),
    ]
    log += [
        log_row(12, "bad", "add", quad("s", "x:p", "x:o")),
        log_row(13, "bad", "commit"),
    ]
    insert, delete = (
        f"{operation} DATA \n{{ \n{LINE}}}; " for operation in ("INSERT", "DELETE")
    )
    result_df = jobs.export_transaction_scripts(
        spark, write_tables(tmp_path, txn_log=log * 2), f"{tmp_path}/out", files=True
    )
    assert sorted(rows(result_df)) == [
        ("a", 10, insert + delete),
        ("b", 9, insert),
        ("empty", 11, ""),
    ]
    version = latest_version(spark, f"{tmp_path}/out")
    assert folder_text(*version.folders("files")) == insert + insert + delete
    assert rows(version.read("failed_transactions")) == [("bad", 13, "invalid_iri")]


def get_scripts_by_blank_node(assignments):
    scripts_by_node = defaultdict(set)
    for s, _, o, dt, _, _, script_id in assignments:
        for node in (s, o)[: 1 if dt else 2]:
            if node.startswith("_:"):
                scripts_by_node[node].add(script_id)
    return scripts_by_node


def test_only_blank_node_components_can_exceed_script_size_limit():
    chain = [quad(f"_:c{n}", "x:next", f"_:c{n + 1}") for n in range(25)]
    small_components = [
        quad(f"x:{n}", f"x:p{k}", f"_:b{n}")
        for n in range(30)
        for k in range(1 + n % 7)
    ]
    ground_quads = [quad(f"x:{n}", "x:p", "_:c0", XSD_STRING) for n in range(43)]
    assignments = rows(
        scripts.assign_scripts(quads(*chain, *small_components, *ground_quads), most=10)
    )
    assert Counter(row[:6] for row in assignments) == Counter(
        chain + small_components + ground_quads
    )
    scripts_by_node = get_scripts_by_blank_node(assignments)
    assert all(len(script_ids) == 1 for script_ids in scripts_by_node.values())
    sizes = Counter(row[6] for row in assignments)
    assert sizes.pop(*scripts_by_node["_:c0"]) == len(chain)
    assert max(sizes.values()) <= 10 and len(sizes) <= 2 * len(assignments) / 5


def test_store_scripts_contain_each_valid_statement_once(spark, data, tmp_path):
    result_df = jobs.export_store_scripts(
        spark, str(data / "sf0.01"), str(tmp_path), files=True
    )
    valid_statements_sql = (
        f"FROM {common_sql.STATEMENTS} WHERE {common_sql.IS_WELL_FORMED}"
    )
    assert collect_multiset(result_df.drop("script_id")) == collect_multiset(
        connect_duckdb(data / "sf0.01").sql(valid_statements_sql).to_arrow_table()
    )
    assert all(
        len(script_ids) == 1
        for script_ids in get_scripts_by_blank_node(rows(result_df)).values()
    )
    sizes = Counter(collect_column(result_df, "script_id"))
    assert max(sizes.values()) <= 10_000 and len(sizes) <= 1 + sizes.total() / 2_000
    files = local_path(*latest_version(spark, str(tmp_path)).folders("files")).iterdir()
    assert {
        int(path.stem): path.read_bytes().count(b" . \n") for path in files
    } == sizes


def test_delete_scripts_target_given_graphs_and_reject_blank_nodes():
    deletes_df = scripts.quads_to_updates(quads(LINK), "remove", ["x:g"])
    assert collect_column(deletes_df, "text") == [
        f"DELETE DATA \n{{ \n    GRAPH <x:g> {{ \n{LINE}    }}\n}}"
    ]
    with pytest.raises(SparkRuntimeException, match="cannot export"):
        scripts.quads_to_updates(quads(("_:b", "x:p", "x:o")), "remove").collect()


def test_nquads_round_trip(spark, tmp_path):
    texts = ["", " a\\n\n\r\"' . # \u2028\x01😀", "\\u0041", "x" * 100_000]
    store = [quad("_:a.b", "x:p", text, XSD_STRING, g="x:g") for text in texts]
    store += [
        LINK,
        quad("x:s", "x:p", "_:o"),
        quad("x:s", "x:p", "<x:o>", RDF_LANG_STRING, "de-ch"),
    ]
    jobs.export_nquads(spark, write_tables(tmp_path, quads=store), f"{tmp_path}/out")
    (dump_dir,) = latest_version(spark, f"{tmp_path}/out").folders("text")
    assert collect_multiset(import_nquads(spark, {"nquads": dump_dir})) == Counter(
        store
    )


def test_compressed_dump_is_smaller_and_round_trips(spark, tmp_path):
    store = [quad(f"x:{n}", "x:p", "a long text " * 10, XSD_STRING) for n in range(500)]
    input_dir = write_tables(tmp_path, quads=store)
    lines_df = jobs.export_nquads(spark, input_dir, f"{tmp_path}/out", compressed=True)
    (dump_dir,) = latest_version(spark, f"{tmp_path}/out").folders("text")
    assert (
        StoragePath(spark, dump_dir).size()
        < sum(map(len, collect_column(lines_df, "line"))) / 5
    )
    assert collect_multiset(import_nquads(spark, {"nquads": dump_dir})) == Counter(
        store
    )


def test_import_nquads_accepts_short_forms_and_quarantines_malformed_lines(
    spark, tmp_path
):
    valid_lines = {
        "<x:s><x:p><x:o>.# packed": LINK,
        '\t<x:\\u00e9> <x:p> "\\uFEFF\\U0001F600" _:g. ': quad(
            "x:é", "x:p", "\ufeff😀", XSD_STRING, g="urn:nodeid:g"
        ),
        '<x:s> <x:p> "a"@EN .': quad("x:s", "x:p", "a", RDF_LANG_STRING, "en"),
    }
    # Synthetic lines that are intentionally malformed.
    malformed_lines = [
        "<x:s> <x:p> <x:o>",
        '"s" <x:p> <x:o> .',
        '<x:s> <x:p> "\\uD800" .',
        "<x:s> <x:p> <a b> .",
    ]
    (tmp_path / "nquads").write_text(
        "\r\n".join([*valid_lines, "", " # a comment", *valid_lines, *malformed_lines])
    )
    assert collect_multiset(
        import_nquads(spark, str(tmp_path), f"{tmp_path}/out")
    ) == Counter(valid_lines.values())
    assert sorted(
        collect_column(
            latest_version(spark, f"{tmp_path}/out").read("bad_lines"), "line"
        )
    ) == sorted(malformed_lines)


def test_export_nquads_quarantines_invalid_labels_tags_and_iris(spark, tmp_path):
    # Synthetic statements that are intentionally malformed.
    expected_reasons = {
        quad("_:a b", "x:p", "x:o"): "invalid_label",
        quad("x:s", "x:p", "_:a .\n<x:s> <x:p> _:b"): "invalid_label",
        quad(*LINK[:3], g="_:g."): "invalid_label",
        quad("x:s", "x:p", "text", RDF_LANG_STRING, "en us"): "invalid_tag",
        quad("x:s", "p", "x:o"): "invalid_iri",
    }
    input_dir = write_tables(tmp_path, quads=[LINK, *expected_reasons])
    assert rows(jobs.export_nquads(spark, input_dir, f"{tmp_path}/out")) == [
        (LINE.strip(),)
    ]
    invalid_rows = rows(latest_version(spark, f"{tmp_path}/out").read("invalid"))
    assert {row[:6]: row[6] for row in invalid_rows} == expected_reasons


def test_blank_node_labels_can_be_scoped_per_file(spark, tmp_path):
    (tmp_path / "nquads").mkdir()
    for name in ("one.nt", "two.nt"):
        (tmp_path / "nquads" / name).write_text("_:b0 <x:p> _:b0 .")
    assert import_nquads(spark, str(tmp_path)).count() == 1
    scoped_rows = rows(import_nquads(spark, str(tmp_path), labels_by_file=True))
    assert len(scoped_rows) == 2 and all(
        s == o and s.startswith("_:") for s, _, o, *_ in scoped_rows
    )


def test_captured_documents_are_imported_line_by_line(spark, tmp_path):
    valid_lines = ["\ufeff _:é.1 <x:p>_:b _:g.#c\r", "<x:s>\t<x:p> <x:o> ."]
    ignored_lines = [None, "", "\ufeff # <x:s> <x:p> <x:silent> ."]
    # Synthetic lines that are intentionally malformed.
    malformed_lines = [
        "_:-a <x:p> <x:o> .",
        '<x:s> <x:p> "a\rb" .',
        "<_:a> <x:p> <x:o> .",
    ]
    malformed_lines += ["x:s\nx:p\nx:o\n\n\n\n"]
    lines = [
        (file_id, *line)
        for file_id in (1, 2)
        for line in enumerate(valid_lines + ignored_lines + malformed_lines, 1)
    ]
    input_dir = write_tables(tmp_path, dump_lines=lines * 2)
    store_df = import_dump_lines(spark, input_dir, f"{tmp_path}/out")
    scoped_quads = [
        quad(f"_:f{n}_é.1", "x:p", f"_:f{n}_b", g=f"urn:nodeid:f{n}_g") for n in (1, 2)
    ]
    assert collect_multiset(store_df) == Counter([LINK, *scoped_quads])
    quarantined_df = latest_version(spark, f"{tmp_path}/out").read("bad_lines")
    assert collect_multiset(quarantined_df) == Counter(
        line for line in lines if line[2] in malformed_lines
    )


def test_incremental_load_extends_dictionary_and_preserves_ids(spark, data, tmp_path):
    def extract_terms(statement):
        s, p, o, dt, lang, g = statement[:6]
        return [(s, None, None), (p, None, None), (o, dt, lang), g and (g, None, None)]

    input_dir = data / "sf0.001"
    ids_by_term = {}
    loaded_quads = set()
    for name in ("quads", "graph_dumps"):
        encoded_rows = rows(
            jobs.encode_store(spark, str(input_dir), str(tmp_path), loads=[name])
        )
        loaded_quads |= set(connect_duckdb(input_dir).sql(f"FROM {name}").fetchall())
        assert Counter(row[:6] for row in encoded_rows) == Counter(loaded_quads)
        for row in encoded_rows:
            for term, term_id in zip(extract_terms(row), row[6:], strict=True):
                assert term_id == (
                    ids_by_term.setdefault(term, term_id) if term else None
                )
        assert sorted(ids_by_term.values()) == list(range(len(ids_by_term)))
        saved_entries = rows(latest_version(spark, str(tmp_path)).read("dictionary"))
        assert sorted(saved_entries) == sorted(
            (term_id, *term) for term, term_id in ids_by_term.items()
        )


def test_dictionary_decode_spreads_skewed_subject_across_partitions(
    configure, monkeypatch
):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 200)
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    store = [quad("x:hub", "x:lists", f"x:{n}") for n in range(2000)]
    entries_df = materialize(dictionary.build_new_entries(quads(*store)))
    decoded_df = dictionary.decode(
        materialize(dictionary.encode(quads(*store), entries_df)), entries_df
    )
    rows_with_partition = rows(
        decoded_df.selectExpr("*", "spark_partition_id() AS task")
    )
    assert Counter(row[:6] for row in rows_with_partition) == Counter(store)
    assert max(Counter(row[-1] for row in rows_with_partition).values()) < 500


def test_request_queries_prevent_injection_through_bindings(spark, tmp_path):
    expected = {
        (
            "select",
            "x:s",
            None,
            None,
            "ignored",
            None,
        ): "SELECT (<x:s> AS ?a) ?b ?c WHERE { <x:s> ?b ?c }",
        (
            "ask",
            None,
            "x:p",
            '" }',
            RDF_LANG_STRING,
            "en",
        ): 'ASK { ?a <x:p> "\\" }"@en }',
        ("ask", "x:s> }", None, None, None, None): None,
        ("ask", None, None, "a", RDF_LANG_STRING, "en }"): None,
        ("ask", None, None, "_:b", None, None): None,
    }
    input_dir = write_tables(
        tmp_path, requests=[(n, *request) for n, request in enumerate(expected)]
    )
    assert sorted(rows(jobs.export_request_queries(spark, input_dir))) == list(
        enumerate(expected.values())
    )


def test_patch_scripts_contain_only_latest_change_per_statement(spark, tmp_path):
    readded_quad = quad("x:s", "x:p", "x:kept")
    new_blank_quad = quad("_:new", "x:p", "x:o")
    known_blank_quad = quad("x:s", "x:q", "_:old")
    # Synthetic language tag that attempts SPARQL injection.
    injection_quad = quad("x:s", "x:p", "text", RDF_LANG_STRING, "en } ; DROP ALL ; #")
    changes = [
        ("add", LINK),
        ("remove", readded_quad),
        ("remove", LINK),
        ("remove", ("_:no", *LINK[1:])),
    ]
    changes += [
        ("add", statement)
        for statement in (
            readded_quad,
            new_blank_quad,
            known_blank_quad,
            injection_quad,
        )
    ]
    log = [log_row(n, "t", *entry) for n, entry in enumerate([*changes, ("commit",)])]
    input_dir = write_tables(tmp_path, txn_log=log, quads=[quad("_:old", "x:p", "x:o")])
    result_df = jobs.export_patch_scripts(spark, input_dir, f"{tmp_path}/out")
    delete_script, insert_script = sorted(collect_column(result_df, "script"))
    assert delete_script == f"DELETE DATA \n{{ \n{LINE}}}"
    inserted_lines = sorted(insert_script.splitlines()[2:-1])
    assert inserted_lines == ["<x:s> <x:p> <x:kept> . ", "_:new <x:p> <x:o> . "]
    excluded_rows = rows(
        latest_version(spark, f"{tmp_path}/out").read("left_out")["o", "reason"]
    )
    assert dict(excluded_rows) == {"_:old": "known_blank_node", "text": "invalid_tag"}
