"""Small test cases with hand-computed expected results."""

from collections import Counter
from datetime import UTC, datetime

import pytest

from quadframes import vocabulary as V
from quadframes.jobs import (
    analyses,
    exports,
    graphs,
    lookups,
    names,
    quality,
    replies,
    transactions,
    updates,
)
from tests.support import (
    collect_multiset,
    log_row,
    timestamp_at_minute,
    quad,
    response,
    select_xml,
    write_tables,
)

A = quad("x:s", "x:p", "x:a")
B = quad("x:s", "x:p", "x:b")


@pytest.fixture
def run(spark, tmp_path):
    """Run a job with every row duplicated in the input tables that allow duplicates."""

    def run_job(job, **tables):
        if "quads" in tables:
            tables["quads"] = [quad(*row) for row in tables["quads"]]
        duplicated = {
            name: rows * (1 + (name != "update_calls")) for name, rows in tables.items()
        }
        return collect_multiset(job(spark, write_tables(tmp_path, **duplicated)))

    return run_job


def text(s, p, o):
    return s, p, o, V.XSD_STRING


def test_filter_compares_values_and_drops_type_errors(run):
    prices = [
        ("020", V.XSD_INT),
        ("2e1", V.XSD_DOUBLE),
        ("100", V.XSD_INT),
        ("50", V.XSD_STRING),
    ]
    prices += [("NaN", V.XSD_DOUBLE), (" 50", V.XSD_INT)]
    times = [
        "2019-12-31T23:00:00-01:00",
        "2020-01-01T00:30:00+01:00",
        "2020-02-30T00:00:00",
    ]
    store = [("x:w", names.PRICE, *price) for price in prices]
    store += [("x:w", names.PUBLISHED, time, V.XSD_DATE_TIME) for time in times]
    expected_time = datetime(2020, 1, 1, tzinfo=UTC)
    assert run(analyses.filter_by_value, quads=store) == Counter(
        ("x:w", *price, times[0], 20.0, expected_time) for price in prices[:2]
    )


def test_aggregates_skip_non_numeric_values(run):
    works_by_creator = {"x:al": "12", "x:bo": "23", "x:cy": "14"}
    store = [
        (f"x:w{n}", names.CREATOR, person)
        for person in works_by_creator
        for n in works_by_creator[person]
    ]
    store += [
        ("x:w1", names.PRICE, *price) for price in [("1", V.XSD_INT), ("01", V.XSD_INT)]
    ]
    store += [
        ("x:w1", names.PRICE, "4.0", V.XSD_DECIMAL),
        text("x:w2", names.PRICE, "9"),
    ]
    store += [("x:w3", names.PRICE, "INF", V.XSD_DOUBLE)]
    assert run(analyses.aggregate_by_group, quads=store) == Counter(
        [
            ("x:al", 2, 4, 3, 6.0, 2.0, 1.0, 4.0),
            ("x:bo", 2, 2, 0, None, None, None, None),
        ]
    )


def test_concatenates_distinct_names_in_code_point_order(run):
    store = [(f"x:{n}", names.EMPLOYER, "x:org") for n in range(3)] + [
        ("x:2", names.NAME, "x:iri")
    ]
    store += [text("x:0", names.NAME, name) for name in ("al", "Zoe", "")]
    store += [("x:1", names.NAME, "al", V.RDF_LANG_STRING, "en")]
    assert run(analyses.concat_by_group, quads=store) == {("x:org", 2, "; Zoe; al"): 1}


def test_terms_differ_by_lexical_form_datatype_and_language_but_not_graph(run):
    terms = [("1", V.XSD_INT, None), ("01", V.XSD_INT, None), ("1", None, None)]
    terms += [("1", V.RDF_LANG_STRING, tag) for tag in ("en", "de")]
    store = [
        (s, "x:p", *term, g)
        for term in terms
        for s, g in [("x:a", None), ("x:b", "x:g")]
    ]
    assert run(lookups.distinct_terms, quads=store) == Counter(
        ("x:p", *term) for term in terms
    )


def test_top_per_group_includes_ties(run):
    staff = {"x:big": "abc", "x:small": "cd", "x:unloved": "d"}
    store = [
        (f"x:{person}", names.EMPLOYER, org) for org in staff for person in staff[org]
    ]
    store += [
        (f"x:{src}", names.LIKES, f"x:{dst}") for src, dst in "aa ba ab cb ac".split()
    ]
    store += [text("x:b", names.LIKES, "x:c")]
    assert run(analyses.top_per_group, quads=store) == Counter(
        [("x:big", "x:a", 2), ("x:big", "x:b", 2), ("x:small", "x:c", 1)]
    )


def test_infers_types_from_domains_ranges_and_cyclic_hierarchies(run):
    rules = [("x:sub", V.RDFS_SUB_PROPERTY_OF, "x:p"), ("x:p", V.RDFS_DOMAIN, "x:D")]
    rules += [("x:p", V.RDFS_RANGE, "x:R"), ("x:D", V.RDFS_SUB_CLASS_OF, "x:E")]
    rules += [("x:E", V.RDFS_SUB_CLASS_OF, "x:D")]
    store = [
        ("x:a", "x:sub", "x:b"),
        text("x:a", "x:p", "x:c"),
        ("x:a", V.RDF_TYPE, "x:E"),
    ]
    assert run(graphs.infer_types, quads=store, ontology=rules) == Counter(
        [("x:a", "x:D", False), ("x:a", "x:E", True), ("x:b", "x:R", False)]
    )


def test_link_inference_chains_rules_and_does_not_invert_literals(run):
    rules = [
        ("x:sub", V.RDFS_SUB_PROPERTY_OF, "x:p"),
        ("x:back", V.OWL_INVERSE_OF, "x:p"),
    ]
    store = [
        ("x:a", "x:sub", "x:b"),
        text("x:a", "x:sub", "t"),
        quad("x:a", "x:p", "x:b", g="x:g"),
    ]
    assert run(graphs.infer_links, quads=store, ontology=rules) == Counter(
        [("x:b", "x:back", "x:a", None, None), ("x:a", "x:p", "t", V.XSD_STRING, None)]
    )


def test_reports_functional_property_and_range_violations(run):
    rules = [
        ("x:p", V.RDF_TYPE, V.OWL_FUNCTIONAL_PROPERTY),
        ("x:p", V.RDFS_RANGE, "x:R"),
    ]
    rules += [("x:Sub", V.RDFS_SUB_CLASS_OF, "x:R")]
    store = [("x:a", "x:p", o) for o in ("x:fit", "x:odd", "x:untyped")]
    store += [text("x:a", "x:p", "x:odd")]
    store += [("x:fit", V.RDF_TYPE, "x:Sub"), ("x:odd", V.RDF_TYPE, "x:Other")]
    store += [quad("x:b", "x:p", "x:fit", g=graph) for graph in (None, "x:g")]
    assert run(quality.check_ontology_rules, quads=store, ontology=rules) == Counter(
        [("x:a", "x:p", "many_values", 4), ("x:a", "x:p", "wrong_class", 1)]
    )


def test_predicate_profile_counts(run):
    store = [A, (*A[:5], "x:g"), ("x:t", "x:p", "x:a")]
    store += [("x:s", "x:p", "_:b"), text("x:s", "x:p", "_:b")]
    assert run(quality.profile_predicates, quads=store) == {
        ("x:p", 5, 4, 2, 3, 2, 2, 1, 1): 1
    }


def test_link_is_counted_for_each_class_pair(run):
    store = [
        A,
        B,
        ("x:s", "x:p", "x:c"),
        text("x:s", "x:p", "t"),
        ("x:a", V.RDF_TYPE, "x:A"),
    ]
    store += [("x:s", V.RDF_TYPE, class_iri) for class_iri in ("x:S", "x:T")]
    assert run(quality.summarize_class_links, quads=store) == Counter(
        (class_iri, "x:p", *rest)
        for class_iri in ("x:S", "x:T")
        for rest in [("x:A", 1, 1), (None, 2, 1)]
    )


def test_only_undescribed_resources_are_reported_as_dangling(run):
    store = [
        A,
        B,
        ("x:a", "x:q", "x:b"),
        ("x:a", "x:p", "x:b"),
        ("x:a", "x:p", V.RDF_NIL),
    ]
    store += [("x:a", V.RDF_TYPE, "x:Class"), text("x:a", "x:p", "x:text")]
    assert run(quality.find_dangling_links, quads=store) == {("x:b", 3, 2, "x:a"): 1}


def test_audit_counts_changes_up_to_first_commit_or_rollback(run):
    log = [log_row(1, "whole", "add", A), log_row(2, "whole", "remove", A)]
    log += [log_row(3, "whole", "add", quad("x:s", "x:p", None))]
    log += [log_row(4, "whole", "commit", n_changes=2), log_row(5, "whole", "rollback")]
    log += [log_row(6, "unsaid", "commit"), log_row(7, "undone", "rollback")]
    log += [log_row(8, "undone", "add", A), log_row(9, "open", "add", A)]
    assert run(transactions.audit_transactions, txn_log=log) == {
        ("whole", "committed", 4, 1, 1, 1, True): 1,
        ("unsaid", "committed", 6, 0, 0, 0, False): 1,
        ("undone", "rolled_back", 7, 0, 0, 1, None): 1,
        ("open", "open", None, 1, 0, 0, None): 1,
    }


def test_log_compaction_keeps_only_net_changes(run):
    new = quad("x:s", "x:p", "x:new")
    absent = quad("x:s", "x:p", "x:absent")
    steps = [("slow", "add", new), ("fast", "add", A), ("open", "add", absent)]
    steps += [("fast", "remove", statement) for statement in (new, B, absent)]
    steps += [("fast", "commit"), ("slow", "commit")]
    log = [log_row(seq, *step) for seq, step in enumerate(steps)]
    assert run(transactions.compact_change_log, quads=[A, B], txn_log=log) == Counter(
        [(*new, "add", "slow", 7), (*B, "remove", "fast", 6)]
    )


def test_only_dumped_graphs_are_replaced(run):
    retained, removed, added = (
        quad("x:s", "x:p", o, g="x:g") for o in ("x:a", "x:b", "x:c")
    )
    new_graph_quad = quad(*A[:3], g="x:new")
    dumps = [retained, added, new_graph_quad]
    actual = run(
        updates.replace_graphs, quads=[B, retained, removed], graph_dumps=dumps
    )
    assert actual == Counter(
        [(*B, False), (*retained, False), (*added, True), (*new_graph_quad, True)]
    )


def test_delete_does_not_cascade_and_preserves_literals(run):
    flags = [
        ("x:gone", names.ACTIVE, flag, V.XSD_BOOLEAN, None, "x:g")
        for flag in ("0", "true")
    ]
    deleted = [*flags, ("x:gone", "x:p", "_:b"), ("x:s", "x:p", "x:gone")]
    retained = [
        ("_:b", "x:p", "x:o"),
        text("x:s", "x:p", "x:gone"),
        text("x:s", names.ACTIVE, "0"),
    ]
    retained += [("x:t", names.ACTIVE, "FALSE", V.XSD_BOOLEAN)]
    assert run(updates.delete_where, quads=deleted + retained) == Counter(
        quad(*row) for row in retained
    )


def test_query_is_unanswered_per_endpoint_until_valid_response(run):
    valid_body = select_xml("a")
    responses = [
        response(1, valid_body[:-12], at=5),
        response(2, None, status=None, at=5),
    ]
    responses += [
        response(3, valid_body, status=204, at=1),
        response(4, valid_body, form="ask", query_id=2),
    ]
    responses += [
        response(5, valid_body, endpoint="x:other"),
        response(6, "", endpoint="x:other", at=9),
    ]
    assert run(replies.find_unanswered_queries, responses=responses) == {
        (1, "urn:e:1", 3, 2, timestamp_at_minute(5), None, True): 1,
        (2, "urn:e:1", 1, 4, timestamp_at_minute(0), 200, False): 1,
    }


def test_exports_clear_calls_as_sparql_updates(run):
    graph_lists = [None, [None, "x:g"], ["x:g", "_:b"], ["no iri"]]
    calls = [
        (n, timestamp_at_minute(n), "clear", graph_list)
        for n, graph_list in enumerate(graph_lists)
    ]
    assert run(
        exports.export_clear_scripts,
        update_calls=[*calls, (9, timestamp_at_minute(9), "add", [])],
    ) == {
        (0, "CLEAR ALL"): 1,
        (1, "CLEAR DEFAULT; CLEAR GRAPH <x:g>; "): 1,
    }


def test_reconciliation_ranks_by_endpoint_count_then_recency_then_smallest_term(run):
    claims = [("votes", "x:1", 1, 0), ("votes", "x:1", 2, 0), ("votes", "x:2", 3, 5)]
    claims += [("votes", "x:2", 3, 6), ("time", "x:1", 1, 0), ("time", "x:2", 2, 1)]
    claims += [("term", "x:2", 1, 0), ("term", "x:1", 2, 0)]
    responses = []
    for subject, value, endpoint, minute in claims:
        results = (
            zip("abc", map("<uri>{}</uri>".format, (subject, p, value)), strict=True)
            for p in ("x:p", "x:many")
        )
        body = select_xml("abc", *results)
        responses.append(
            response(len(responses), body, endpoint=f"x:e{endpoint}", at=minute)
        )
    actual = run(
        replies.reconcile_endpoint_values,
        responses=responses,
        ontology=[("x:p", V.RDF_TYPE, V.OWL_FUNCTIONAL_PROPERTY)],
        quads=[
            ("votes", "x:p", "x:1"),
            ("time", "x:p", "x:1"),
            ("unclaimed", "x:p", "x:1"),
        ],
    )
    assert actual == {
        ("votes", "x:p", "x:1", None, None, 2, 2, "confirmed"): 1,
        ("time", "x:p", "x:2", None, None, 1, 2, "conflict"): 1,
        ("term", "x:p", "x:1", None, None, 1, 2, "new"): 1,
    }
