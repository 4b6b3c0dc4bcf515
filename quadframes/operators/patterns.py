"""Triple pattern matching, variable binding, and ASK and CONSTRUCT queries.

In a pattern, ``"?name"`` is a variable, any other string is a resource and a ``Term`` is used as is.
Constants and bindings become plain column comparisons, which Spark pushes down to the scan.
"""

from enum import Enum
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from quadframes.functions.terms import (
    Term,
    to_constant_term,
    is_iri,
    is_resource,
    is_term,
    null_text,
    object_columns,
    object_term,
    term,
)
from quadframes.functions.variables import as_term


class GraphScope(Enum):
    """Graphs to match against when no named graph or graph variable is given."""

    ALL_GRAPHS = "all graphs, merged"
    DEFAULT_GRAPH = "the default graph only"


def _parse_variable(value: object) -> str | None:
    return value[1:] if isinstance(value, str) and value.startswith("?") else None


def _scan_pattern(
    quads: DataFrame,
    pattern: dict[str, Term | str],
    graph: GraphScope | str,
    links_only: bool,
) -> DataFrame:
    if graph is GraphScope.DEFAULT_GRAPH:
        quads = quads.filter(F.col("g").isNull())
    elif graph is not GraphScope.ALL_GRAPHS:
        pattern = {**pattern, "g": graph}
    columns_by_variable: dict[str, list[str]] = {}
    for column, pattern_term in pattern.items():
        if name := _parse_variable(pattern_term):
            columns_by_variable.setdefault(name, []).append(column)
        else:
            value = (
                object_term()
                if column == "o" and not links_only
                else term(F.col(column))
            )
            quads = quads.filter(is_term(value, pattern_term))
    projection = []
    for name, (first_col, *other_cols) in columns_by_variable.items():
        quads = quads.filter(F.col(first_col).isNotNull())
        for other_col in other_cols:
            quads = quads.filter(F.col(first_col) == F.col(other_col))
        if other_cols and "o" in (first_col, *other_cols):
            quads = quads.filter(F.col("dt").isNull())
        allows_literals = first_col == "o" and not other_cols and not links_only
        projection.append(
            (object_term() if allows_literals else F.col(first_col)).alias(name)
        )
    return quads.select(*projection)


def match(
    quads: DataFrame,
    subject: str,
    predicate: str,
    obj: Term | str,
    graph: GraphScope | str = GraphScope.ALL_GRAPHS,
    distinct: bool = True,
) -> DataFrame:
    """Return the solutions of a triple pattern, with one column per variable.

    A repeated variable forces equality. ``graph`` is a scope, the IRI of a named graph, or a
    variable that ranges over the named graphs. If duplicates are acceptable, pass
    ``distinct=False`` to avoid the only shuffle.
    """
    solutions = _scan_pattern(
        quads, {"s": subject, "p": predicate, "o": obj}, graph, links_only=False
    )
    return solutions.distinct() if distinct else solutions


def match_links(
    quads: DataFrame,
    subject: str,
    predicate: str,
    obj: str,
    graph: GraphScope | str = GraphScope.ALL_GRAPHS,
    distinct: bool = True,
) -> DataFrame:
    """Like ``match``, but restricted to resource objects. All columns are plain strings."""
    link_quads = quads.filter(F.col("dt").isNull())
    solutions = _scan_pattern(
        link_quads, {"s": subject, "p": predicate, "o": obj}, graph, links_only=True
    )
    return solutions.distinct() if distinct else solutions


def matches_bindings(solutions: DataFrame, /, **bindings: Term | str) -> Column:
    """Check whether a row binds each named variable to exactly the given term."""
    condition = F.lit(True)
    for name, expected in bindings.items():
        is_string = isinstance(solutions.schema[name].dataType, StringType)
        condition &= is_term(
            term(F.col(name)) if is_string else as_term(solutions, name), expected
        )
    return condition


def bind(solutions: DataFrame, /, **bindings: Term | str) -> DataFrame:
    """Filter solutions by the given bindings, keeping the bound variables in the output."""
    return solutions.filter(matches_bindings(solutions, **bindings))


def ask(solutions: DataFrame, /, **bindings: Term | str) -> DataFrame:
    """Return a single row whose ``answer`` is true if any solution matches.

    Each task stops at its first match.
    """
    first_match = bind(solutions, **bindings).limit(1)
    return first_match.agg((F.count(F.lit(1)) > 0).alias("answer"))


def ask_all(
    solutions: DataFrame, queries: dict[str, dict[str, Term | str]]
) -> DataFrame:
    """Return ``(question, answer)`` per named set of bindings, using one pruned scan for each."""
    answers = (
        ask(solutions, **bindings).select(F.lit(query_name).alias("question"), "answer")
        for query_name, bindings in queries.items()
    )
    return reduce(DataFrame.union, answers)


def construct(
    solutions: DataFrame,
    subject: str,
    predicate: str,
    obj: Term | str,
    graph: str | None = None,
) -> DataFrame:
    """Instantiate a triple template for each solution, skipping invalid statements."""

    def resolve_term(pattern_term: Term | str) -> Column:
        if name := _parse_variable(pattern_term):
            return as_term(solutions, name)
        return term(
            *(F.lit(part).cast("string") for part in to_constant_term(pattern_term))
        )

    s = resolve_term(subject)
    p = resolve_term(predicate)
    o = resolve_term(obj)
    return solutions.filter(is_resource(s) & is_iri(p) & o.isNotNull()).select(
        s["text"].alias("s"),
        p["text"].alias("p"),
        *object_columns(o),
        (null_text() if graph is None else F.lit(graph)).alias("g"),
    )
