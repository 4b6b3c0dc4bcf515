from bisect import bisect_left, bisect_right
from collections import Counter
from itertools import combinations

import pytest

from quadframes.jobs import common_sql as sql
from quadframes.jobs import estimates
from quadframes.operators import sketches
from tests.support import connect_duckdb, make_df, quads, rows


@pytest.fixture(scope="module")
def tables(data):
    return str(data / "sf0.1")


def test_distinct_counts(spark, tables):
    exact_counts = connect_duckdb(tables).sql("""
        SELECT if(grouping(g) = 1, 'all', 'graph'), g, count(*), count(DISTINCT s),
            count(DISTINCT (o, dt, lang))
        FROM quads GROUP BY ROLLUP (g)""")
    expected = {
        row[:2]: (row[2], pytest.approx(row[3:], rel=0.05, abs=2))
        for row in exact_counts.fetchall()
    }
    actual = rows(estimates.approx_distinct_terms(spark, tables))
    assert {row[:2]: (row[2], row[3:]) for row in actual} == expected


def test_empty_store_returns_zero_total_row():
    assert rows(sketches.distinct_terms_per_graph(quads())) == [("all", None, 0, 0, 0)]


def test_quantiles(spark, tables):
    values_sql = f"SELECT p, {sql.NUMBER} AS v FROM {sql.TRIPLES} WHERE v IS NOT NULL"
    values_by_predicate = dict(
        connect_duckdb(tables)
        .sql(f"SELECT p, list(v ORDER BY v) FROM ({values_sql}) GROUP BY p")
        .fetchall()
    )
    for p, n, min_value, max_value, *quantiles in rows(
        estimates.approx_value_quantiles(spark, tables)
    ):
        values = values_by_predicate.pop(p)
        assert (n, min_value, max_value) == (len(values), values[0], values[-1])
        for probability, value in zip(
            estimates.QUANTILES.values(), quantiles, strict=True
        ):
            ranks = range(
                bisect_left(values, value) + 1, bisect_right(values, value) + 1
            )
            assert any(abs(rank - probability * n) <= 0.01 * n + 1 for rank in ranks)
    assert not values_by_predicate


def test_frequent_terms(spark, tables):
    statements = (
        connect_duckdb(tables).sql("SELECT s, o, dt, lang FROM quads").fetchall()
    )
    exact_counts = Counter(("subject", s, None, None) for s, *_ in statements)
    exact_counts += Counter(("object", *term) for _, *term in statements)
    actual = {
        row[:4]: row[4] for row in rows(estimates.approx_frequent_terms(spark, tables))
    }
    max_error = len(statements) / 1000
    assert {
        term for term, count in exact_counts.items() if count >= 2 * max_error
    } <= actual.keys()
    assert all(
        exact_counts[term] >= max_error >= abs(exact_counts[term] - count)
        for term, count in actual.items()
    )


def test_endpoint_overlap(spark, data):
    input_dir = str(data / "sf0.01")
    iris_sql = f"""WITH {sql.RESPONSE_CTES}
        SELECT endpoint, list(o) FROM terms JOIN selects USING (doc_id) WHERE kind = 'iri'
            GROUP BY ALL"""
    iri_sets = {
        endpoint: set(iris)
        for endpoint, iris in connect_duckdb(input_dir).sql(iris_sql).fetchall()
    }
    actual = {
        row[:2]: row[2:]
        for row in rows(estimates.approx_endpoint_overlap(spark, input_dir))
    }
    assert sorted(actual) == list(combinations(sorted(iri_sets), 2))
    for (a, b), (size_a, size_b, jaccard) in actual.items():
        assert (size_a, size_b) == pytest.approx(
            (len(iri_sets[a]), len(iri_sets[b])), rel=0.05
        )
        assert jaccard == pytest.approx(
            len(iri_sets[a] & iri_sets[b]) / len(iri_sets[a] | iri_sets[b]), abs=0.05
        )


def test_overlap_of_sets_exceeding_sketch_capacity(spark):
    overlapping_df = spark.range(200_000).selectExpr(
        "stack(2, 'a', string(id), 'b', string(id + 100000))"
    )
    actual = sorted(
        rows(
            sketches.estimate_set_overlaps(
                overlapping_df.union(make_df("n string, m string", [("c", "")]))
            )
        )
    )
    expected_size = pytest.approx(200_000, rel=0.05)
    assert actual == [
        ("a", "b", expected_size, expected_size, pytest.approx(1 / 3, abs=0.05)),
        ("a", "c", expected_size, 1, 0.0),
        ("b", "c", expected_size, 1, 0.0),
    ]
