"""Tests for SPARQL response processing. All responses are synthetic; some are deliberately invalid."""

import json
from datetime import UTC, datetime

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    ByteType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    TimestampType,
)

from quadframes.functions.literals import decode
from quadframes.functions.terms import TERM_SCHEMA, Term, literal
from quadframes.jobs import replies as jobs
from quadframes.jobs.replies_sql import INGEST_SELECT_REPLIES
from quadframes.operators import exports, replies
from quadframes.operators.handlers import (
    FingerprintHandler,
    ResultHandler,
    handle_replies,
    handle_solutions,
)
from quadframes.sources.result_files import read_results_xml
from quadframes.sources.versions import latest_version
from quadframes.vocabulary import RDF_LANG_STRING, XSD, XSD_STRING
from tests.support import (
    collect_multiset,
    collect_column,
    connect_duckdb,
    get_executed_plan,
    make_df,
    local_path,
    response,
    rows,
    select_xml,
    write_tables,
)

ONE_RESULT = select_xml("v", [("v", "<uri>urn:a</uri>")])
NESTED = select_xml(
    "v", [("v", "<triple><subject><uri>urn:a</uri></subject></triple>")]
)

TERMS = {
    "<uri> urn:a b </uri>": Term(" urn:a b "),
    "<bnode>b0</bnode>": Term("_:b0"),
    "<unbound/>": None,
    "": None,
    "<literal>  padded </literal>": literal("  padded "),
    "<literal/>": literal(""),
    "<literal> \n\t&#13;</literal>": literal(""),
    "<literal>&#160;</literal>": literal("\xa0"),
    "<literal>a&#13;\n&lt;&amp;&#x1F600;</literal>": literal("a\r\n<&😀"),
    "<literal> <![CDATA[</result></sparql>]]> </literal>": literal(
        " </result></sparql> "
    ),
    "<literal>one<!-- </sparql> -->text</literal>": literal("onetext"),
    f"<literal datatype='{XSD}integer'>007</literal>": literal("007", XSD + "integer"),
    f"<literal datatype='{XSD}int' xml:lang='FR-ca'>chat</literal>": literal(
        "chat", lang="fr-ca"
    ),
}


def read(*responses):
    return replies.parse_distinct_responses(make_df("responses", responses))


def usable(*bodies):
    return replies.filter_select_responses(
        read(*(response(n, body) for n, body in enumerate(bodies)))
    )


def test_typed_literals_decode_to_native_values_in_order():
    timestamp = datetime.fromtimestamp(1607078826.127, UTC)
    cases = [
        ("some string", "string", StringType(), "some string"),
        ("4", "integer", ByteType(), 4),
        ("5", "integer", ShortType(), 5),
        ("6", "integer", LongType(), 6),
        ("234", "integer", IntegerType(), 234),
        ("1.26", "float", FloatType(), pytest.approx(1.26)),
        ("1.23", "double", DoubleType(), 1.23),
        ("2020-12-04T11:47:06.127+01:00", "dateTime", TimestampType(), timestamp),
        ("true", "boolean", BooleanType(), True),
    ]
    results = [
        [("c", f'<literal datatype="{XSD}{dt}">{text}</literal>')]
        for text, dt, *_ in cases
    ]
    parsed_df = replies.parse_results_xml(
        usable(select_xml("c", *results)), ["c"]
    ).orderBy("row_no")
    decoded_rows = rows(
        parsed_df.select(*(decode(F.col("c"), target) for _, _, target, _ in cases))
    )
    assert [row[index] for index, row in enumerate(decoded_rows)] == [
        value for *_, value in cases
    ]


def test_responses_and_files_parse_all_term_kinds_identically(spark, tmp_path):
    duplicate_bindings = [("v", "<uri>urn:first</uri>"), ("v", "<uri>urn:last</uri>")]
    body = select_xml("v", *([("v", xml)] for xml in TERMS), [], duplicate_bindings)
    expected = [*TERMS.values(), None, Term("urn:last")]
    assert (
        collect_column(
            replies.parse_results_xml(usable(body), ["v"]).orderBy("row_no"), "v"
        )
        == expected
    )
    (tmp_path / "1.xml").write_bytes(body.encode())
    assert (
        collect_column(read_results_xml(spark, str(tmp_path), ["v"]), "v") == expected
    )


def test_responses_are_classified_by_first_matching_outcome():
    prefixed_xml = "<r:sparql xmlns:r='urn:r'><r:head/><r:results/></r:sparql>"
    cases = [
        (ONE_RESULT, 200, "usable", None),
        (
            "\ufeff<!-- a --><sparql><results/></sparql ><!-- b -->\n",
            200,
            "usable",
            None,
        ),
        (prefixed_xml, 200, "usable", None),
        ("bla", 500, "http_error", "bla"),
        (ONE_RESULT, 206, "http_error", ONE_RESULT),
        (" \n", 204, "http_error", "Server returned status 204"),
        (None, None, "http_error", "Server returned status null"),
        (None, 200, "malformed", None),
        ("<html><results/></html>", 200, "malformed", None),
        ("<sparqlx><results/></sparqlx>", 200, "malformed", None),
        (ONE_RESULT + ONE_RESULT[:21], 200, "malformed", None),
        (ONE_RESULT + "junk", 200, "malformed", None),
        (ONE_RESULT + "<sparql></sparql>", 200, "malformed", None),
        (ONE_RESULT.replace("urn:a", "a & b"), 200, "malformed", None),
        (ONE_RESULT.replace("urn:a", "\x01"), 200, "malformed", None),
        (ONE_RESULT.replace("urn:a", "\uffff"), 200, "malformed", None),
        (ONE_RESULT.replace("</binding>", ""), 200, "malformed", None),
        ("<sparql/>", 200, "no_answer", None),
        ("<sparql><boolean>true</boolean></sparql>", 200, "no_answer", None),
        (NESTED, 200, "nested_triple", None),
    ]
    classified_df = read(
        *(response(n, body, status) for n, (body, status, *_) in enumerate(cases))
    )
    actual = rows(classified_df.orderBy("doc_id").select("outcome", "message"))
    assert actual == [(outcome, message) for *_, outcome, message in cases]


def test_triage_routes_full_responses_to_usable_or_rejects_table(spark, tmp_path):
    valid = response(1, ONE_RESULT)
    invalid = response(2, "bla", status=500)
    jobs.triage_replies(
        spark, write_tables(tmp_path, responses=[valid, invalid] * 2), f"{tmp_path}/out"
    )
    version = latest_version(spark, f"{tmp_path}/out")
    assert rows(version.read("usable")) == [(*valid, "usable", None)]
    assert rows(version.read("rejects")) == [(*invalid, "http_error", "bla")]


def test_response_truncated_at_any_offset_is_malformed():
    full_body = ONE_RESULT.rstrip()
    truncated_df = read(
        *(response(length, full_body[:length]) for length in range(len(full_body)))
    )
    assert set(collect_column(truncated_df, "outcome")) == {"malformed"}


def test_external_entities_are_never_resolved(tmp_path):
    (tmp_path / "local.txt").write_text("urn:leak")
    doctype = (
        f'<!DOCTYPE sparql [<!ENTITY e SYSTEM "{(tmp_path / "local.txt").as_uri()}">]>'
    )
    body = ONE_RESULT.replace("<sparql", doctype + "<sparql").replace("urn:a", "&e;")
    assert collect_column(read(response(1, body)), "outcome") == ["malformed"]


def test_large_response_is_fully_decoded_and_parsed_once():
    results = ([("v", f"<literal>{n:0200}</literal>")] for n in range(20_000))
    counts_df = replies.result_variables(usable(select_xml("vw", *results)))
    assert rows(counts_df) == [(0, 0, "v", 20_000, 20_000), (0, 1, "w", 20_000, 0)]
    assert get_executed_plan(counts_df).count("from_xml") == 1


@pytest.mark.parametrize(
    "body", [ONE_RESULT[: ONE_RESULT.index("</uri>")], NESTED], ids=["cut", "nested"]
)
def test_read_results_xml_raises_on_invalid_file(spark, tmp_path, body):
    (tmp_path / "7.xml").write_text(body)
    with pytest.raises(Exception, match="7.xml"):
        read_results_xml(spark, str(tmp_path), ["v"]).collect()


def test_ask_result_is_true_only_when_text_is_true():
    cases = {
        "true": True,
        "TRUE": True,
        "\n true ": True,
        "false": False,
        "1": False,
        "": False,
    }
    bodies = [
        f"<sparql><head/><boolean>{text}</boolean></sparql>" for text in cases
    ] + [ONE_RESULT]
    responses_df = read(
        *(response(n, body, form="ask") for n, body in enumerate(bodies))
    )
    actual = rows(
        replies.parse_ask_xml(responses_df).orderBy("doc_id").select("answer", "failed")
    )
    assert actual == [(answer, False) for answer in cases.values()] + [(None, True)]


def test_csv_export_writes_exact_bytes_and_saves_rejects(spark, tmp_path):
    body = select_xml(
        "ab",
        [("b", '<literal>say "hi",\n#é</literal>'), ("a", "<uri>urn:a,b</uri>")],
        [("b", f'<literal datatype="{XSD}double">120</literal>')],
        [("a", "<bnode>x</bnode>"), ("b", "<literal> back\\slash </literal>")],
    )
    responses = [
        response(1, body),
        response(1, body),
        response(2, select_xml("v")),
        response(3, "<a"),
    ]
    jobs.replies_to_csv(
        spark, write_tables(tmp_path, responses=responses), f"{tmp_path}/out"
    )
    version = latest_version(spark, f"{tmp_path}/out")
    file_contents = {
        path.name: path.read_bytes()
        for path in local_path(*version.folders("files")).iterdir()
    }
    assert file_contents == {
        "1.csv": 'a,b\r\n"urn:a,b","say ""hi"",\n#é"\r\n,1.2E2\r\n_:x, back\\slash \r\n'.encode(),
        "2.csv": b"v\r\n",
    }
    assert rows(version.read("rejects").select("doc_id", "body", "outcome")) == [
        (3, "<a", "malformed")
    ]


def test_csv_export_writes_empty_line_for_single_unbound_column():
    assert collect_column(
        exports.csv_documents(usable(select_xml("v", []))), "csv"
    ) == ["v\r\n\r\n"]


def json_cells(doc_id, row_no, binding):
    for name, term in binding.items():
        assert None not in term.values() and term.get("datatype") != XSD_STRING
        kind = term["type"].replace("uri", "iri")
        lang = term.get("xml:lang")
        default_datatype = RDF_LANG_STRING if lang else XSD_STRING
        dt = term.get("datatype", default_datatype) if kind == "literal" else None
        yield doc_id, row_no, name, kind, "_:" * (kind == "bnode") + term[
            "value"
        ], dt, lang


def test_json_objects_and_documents_contain_exactly_the_bound_terms(spark, data):
    data_dir = str(data / "sf0.01")
    bound_terms_sql = f"SELECT * EXCLUDE (var_no) FROM ({INGEST_SELECT_REPLIES}) WHERE kind <> 'unbound'"
    expected = set(rows(connect_duckdb(data_dir).sql(bound_terms_sql).to_arrow_table()))
    from_objects, from_documents = set(), set()
    for doc_id, row_no, count, text in rows(jobs.replies_to_json(spark, data_dir)):
        assert len(json.loads(text)) == count and "\n" not in text
        from_objects.update(json_cells(doc_id, row_no, json.loads(text)))
    for doc_id, text in rows(jobs.replies_to_json_documents(spark, data_dir)):
        document = json.loads(text)
        assert document["head"]["vars"]
        for row_no, binding in enumerate(document["results"]["bindings"]):
            from_documents.update(json_cells(doc_id, row_no, binding))
    assert from_objects == from_documents == expected


def test_handler_processes_results_in_order_and_can_emit_rows():
    class RowNumberHandler(ResultHandler):
        def start(self, names):
            self.count = 0

        def row(self, values):
            self.count += 1
            yield self.count, values[0] and values[0].lang

        def end(self):
            return [(self.count, "end")]

    body = select_xml("v", [("v", "<literal xml:lang='de'>a</literal>")], [])
    result_df = handle_replies(
        usable(body, select_xml("v")), RowNumberHandler, "n int, lang string"
    )
    assert set(rows(result_df)) == {
        (0, 1, "de"),
        (0, 2, None),
        (0, 2, "end"),
        (1, 0, "end"),
    }


def test_handler_error_is_reported_and_end_is_still_called(tmp_path):
    class FailingHandler(ResultHandler):
        def row(self, values):
            raise ValueError("no good")

        def end(self):
            (tmp_path / "ended").touch()

    with pytest.raises(PythonException, match="the handler failed on reply 0"):
        handle_replies(usable(ONE_RESULT), FailingHandler, "n int").collect()
    assert (tmp_path / "ended").exists()


def test_handle_solutions_calls_start_and_end_once_per_partition():
    solutions_df = make_df(
        f"a string, b {TERM_SCHEMA}", [(f"urn:{n}", None) for n in range(50)]
    ).repartition(3)
    start_counts, row_counts, end_counts, _ = zip(
        *rows(
            handle_solutions(
                solutions_df, FingerprintHandler, FingerprintHandler.SCHEMA
            )
        )
    )
    assert (start_counts, sum(row_counts), end_counts) == ((1, 1, 1), 50, (1, 1, 1))


def test_extract_statements_scopes_blank_nodes_per_document_and_reports_reject_reasons():
    iri_xml = "<uri>urn:p</uri>"
    bnode_xml = "<bnode>b</bnode>"
    literal_xml = "<literal>_:b</literal>"
    results = [
        (bnode_xml, iri_xml, literal_xml),
        (literal_xml, iri_xml, iri_xml),
        (iri_xml, bnode_xml, iri_xml),
        (iri_xml, iri_xml, "<uri>a b</uri>"),
    ]
    body = select_xml(
        "abc", *(list(zip("abc", result, strict=True)) for result in results)
    )
    statements_df = replies.extract_statements(usable(body, body))
    assert set(rows(statements_df.filter("reason IS NULL").select("s", "o"))) == {
        ("_:d0_b", "_:b"),
        ("_:d1_b", "_:b"),
    }
    assert collect_multiset(statements_df.select("reason").dropna()) == {
        ("not_a_statement",): 4,
        ("invalid_iri",): 2,
    }


def test_compare_mirrors_uses_latest_results():
    a = [("v", "<uri>urn:a</uri>")]
    b = [("v", "<bnode>1</bnode>")]
    mirror_bodies = {
        1: select_xml("v", a, a, [("v", "<bnode>2</bnode>")]),
        2: select_xml("v", b, a, a),
        3: select_xml("v", a, b, b),
        4: select_xml("vw", a, a, b),
    }
    responses = [response(0, ONE_RESULT, query_id=1, at=-1)]
    for query_id, body in mirror_bodies.items():
        responses.append(
            response(query_id, select_xml("v", a, a, b), query_id=query_id)
        )
        responses.append(
            response(10 + query_id, body, endpoint="urn:e:2", query_id=query_id)
        )
    comparison_df = replies.compare_mirrors(
        replies.filter_select_responses(read(*responses))
    )
    assert collect_column(comparison_df.orderBy("query_id"), "verdict") == [
        "identical",
        "reordered",
        "different",
        "different",
    ]
