import random
from collections import Counter
from itertools import product

import pytest
from pyspark.sql import functions as F

from quadframes.functions.literals import number
from quadframes.functions.terms import TERM_SCHEMA, Term, literal
from quadframes.functions.variables import may_be_unbound, optional_variable
from quadframes.operators import joins, solutions
from quadframes.operators.exports import results_to_csv
from quadframes.operators.mapping import TableMapping, table_to_quads
from quadframes.operators.patterns import (
    GraphScope,
    ask,
    ask_all,
    bind,
    construct,
    match,
    match_links,
)
from quadframes.operators.requests import ask_each, bind_each
from quadframes.vocabulary import XSD_INT, XSD_INTEGER, XSD_STRING
from tests.support import collect_multiset, collect_column, make_df, quad, quads, rows


@pytest.fixture
def store():
    return quads(
        ("x:bob", "x:likes", "x:alice"),
        ("x:bob", "x:likes", "x:alice"),
        ("x:bob", "x:likes", "x:alice", None, None, "x:g"),
        ("x:bob", "x:likes", "x:bob", XSD_STRING),
        ("x:alice", "x:likes", "x:alice", None, None, "x:h"),
        ("x:alice", "x:age", "01", XSD_INTEGER),
    )


def test_select_and_ask_on_typed_record():
    records_df = make_df(
        "id string, name string, n int, boss bigint",
        [("a b", "  Al ", 5, 7), (None, "?", 1, 1)],
    )
    mapping = TableMapping(
        "id", "x:", {"name": "x:name", "n": "x:n", "boss": "x:boss"}, {"boss": "x:"}
    )
    solutions_df = match(
        table_to_quads(records_df, mapping), "?a", "?b", "?c", GraphScope.DEFAULT_GRAPH
    )
    assert set(collect_column(solutions_df, "c")) == {
        literal("  Al "),
        literal("5", XSD_INT),
        Term("x:7"),
    }
    assert rows(bind(solutions_df, b="x:boss")) == [("x:a%20b", "x:boss", Term("x:7"))]
    assert rows(ask(solutions_df, b="x:boss")) == [(True,)]
    assert rows(ask(solutions_df, c=literal("not existing"))) == [(False,)]


def test_graph_scopes(store):
    def match_in_graph(graph):
        return sorted(rows(match(store, "?s", "x:likes", "x:alice", graph)))

    assert match_in_graph(GraphScope.ALL_GRAPHS) == [("x:alice",), ("x:bob",)]
    assert (
        match_in_graph(GraphScope.DEFAULT_GRAPH)
        == match_in_graph("x:g")
        == [("x:bob",)]
    )
    assert match_in_graph("?g") == [("x:alice", "x:h"), ("x:bob", "x:g")]


def test_literal_does_not_match_resource_with_same_text(store):
    assert rows(match(store, "?x", "?p", "?x")) == [("x:alice", "x:likes")]
    joined_df = joins.join_patterns(
        match(store, "x:bob", "x:likes", "?y"),
        match_links(store, "?y", "x:likes", "?z"),
    )
    assert rows(joined_df) == [(Term("x:alice"), "x:alice")]


def test_bindings_use_term_equality_not_value_equality(store):
    bindings_by_name = {
        "as stored": {"c": literal("01", XSD_INTEGER)},
        "respelt": {"c": literal("1", XSD_INTEGER)},
        "literal subject": {"a": literal("x:bob")},
    }
    answers_df = ask_all(match(store, "?a", "?b", "?c"), bindings_by_name)
    assert dict(rows(answers_df)) == {
        "as stored": True,
        "respelt": False,
        "literal subject": False,
    }
    assert rows(ask_all(match(quads(), "?a", "?b", "?c"), {"any": {}})) == [
        ("any", False)
    ]


def test_construct_skips_literal_subjects(store):
    inverse_df = construct(
        match(store, "x:bob", "x:likes", "?o"), "?o", "x:liked_by", "x:bob", "x:g"
    )
    assert rows(inverse_df) == [quad("x:alice", "x:liked_by", "x:bob", g="x:g")]


def test_computed_values_are_exported_as_literals(store):
    solutions_df = match(store, "x:alice", "?p", "?o")
    extended_df = solutions.extend(
        solutions_df, twice=number(F.col("o")) * 2, loud=F.upper("p")
    )
    assert may_be_unbound(extended_df, "twice")
    assert sorted(
        collect_column(results_to_csv(extended_df, ["twice", "loud"]), "line")
    ) == [",X:LIKES", "2.0E0,X:AGE"]


def test_order_by_returns_partial_page_when_limit_exceeds_remaining_rows():
    numbers_df = make_df("n int", zip(range(5)))
    assert rows(
        solutions.order_by(numbers_df, [solutions.Descending(F.col("n"))], 10, 3)
    ) == [(3, 1), (4, 0)]


def test_bind_each_and_ask_each_handle_all_binding_combinations():
    objects = [Term("x:1"), literal("x:1"), literal("x:1", lang="en")]
    triples = list(product(["x:a", "x:b"], ["x:p", "x:q"], objects))[::2]
    requests = (
        list(product([None, "x:a", "x:none"], [None, "x:q"], [None, *objects])) * 2
    )
    solutions_df = make_df(f"a string, b string, c {TERM_SCHEMA}", triples)
    parameters_df = make_df(
        f"id int, a string, b string, c {TERM_SCHEMA}",
        [(n, *request) for n, request in enumerate(requests)],
    )
    expected = Counter(
        (n, *triple)
        for n, request in enumerate(requests)
        for triple in triples
        if all(
            binding in (None, value)
            for binding, value in zip(request, triple, strict=True)
        )
    )
    assert collect_multiset(bind_each(solutions_df, parameters_df)) == expected
    matched_ids = {n for n, *_ in expected}
    answers = rows(ask_each(solutions_df, parameters_df).select("id", "answer"))
    assert sorted(answers) == [(n, n in matched_ids) for n in range(len(requests))]
    assert rows(bind_each(solutions_df, parameters_df.limit(0))) == []


def random_solutions(variables, optional_vars, seed):
    rng = random.Random(seed)
    values = {
        name: ["1", "2", "3", "4", *[None] * (name in optional_vars)]
        for name in variables
    }
    records = [{name: rng.choice(values[name]) for name in variables} for _ in range(9)]
    df = make_df(
        ", ".join(f"{name} string" for name in variables),
        [row.values() for row in records],
    )
    columns = (
        optional_variable(F.col(name), name) if name in optional_vars else name
        for name in variables
    )
    return df.select(*columns), [{k: v for k, v in row.items() if v} for row in records]


def are_compatible(left, right):
    return all(right.get(name, value) == value for name, value in left.items())


@pytest.mark.parametrize(
    ("left_loose", "right_loose"), [("", ""), ("y", ""), ("y", "y"), ("xy", "xy")]
)
def test_joins_follow_sparql_solution_compatibility(left_loose, right_loose):
    left_df, left_rows = random_solutions("axy", left_loose, 1)
    right_df, right_rows = random_solutions("xyb", right_loose, 5)

    def assert_solutions_equal(df, expected):
        assert collect_multiset(df) == Counter(
            tuple(row.get(name) for name in df.columns) for row in expected
        )

    def join_row(row):
        return [row | other for other in right_rows if are_compatible(row, other)]

    assert_solutions_equal(
        joins.join_patterns(left_df, right_df),
        [joined for row in left_rows for joined in join_row(row)],
    )
    assert_solutions_equal(
        joins.optional(left_df, right_df),
        [joined for row in left_rows for joined in join_row(row) or [row]],
    )
    assert_solutions_equal(
        joins.optional(left_df, right_df, F.col("a") < F.col("b")),
        [
            joined
            for row in left_rows
            for joined in [r for r in join_row(row) if r["a"] < r["b"]] or [row]
        ],
    )
    assert_solutions_equal(
        joins.exists(left_df, right_df), [row for row in left_rows if join_row(row)]
    )
    assert_solutions_equal(
        joins.exists(left_df, right_df, negate=True),
        [row for row in left_rows if not join_row(row)],
    )
    assert_solutions_equal(
        joins.minus(left_df, right_df),
        [
            row
            for row in left_rows
            if not any(
                are_compatible(row, other) and row.keys() & other
                for other in right_rows
            )
        ],
    )
    assert_solutions_equal(joins.union(left_df, right_df), left_rows + right_rows)


def test_minus_keeps_rows_with_no_shared_bound_variables():
    left_df = make_df("x string", [(None,), ("1",)]).select(
        optional_variable(F.col("x"), "x")
    )
    right_df = make_df("x string", [("1",)])
    assert rows(joins.minus(left_df, right_df)) == [(None,)]
    assert rows(joins.exists(left_df, right_df, negate=True)) == []


def test_joins_without_shared_variables():
    left_df = make_df("a string", [("1",)])
    right_df = make_df("b string", [("2",)])
    assert (
        rows(joins.minus(left_df, right_df))
        == rows(joins.exists(left_df, right_df))
        == [("1",)]
    )
    assert rows(joins.exists(left_df, right_df, negate=True)) == []
    with pytest.raises(ValueError, match="no variable in common"):
        joins.join_patterns(left_df, right_df)
