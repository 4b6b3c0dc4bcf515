"""Statement table schema and row-level validation.

A row has a subject ``s``, a predicate ``p``, an object ``(o, dt, lang)`` and a graph ``g``, which
is null for the default graph. Tables may contain duplicates; operators treat them as sets.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadframes.functions.canonical import canonical_text
from quadframes.functions.iris import (
    BLANK_NODE_PATTERN,
    graph_iri,
    is_valid_iri,
    is_valid_resource,
)
from quadframes.functions.literals import (
    LANGUAGE_TAG_PATTERN,
    is_ill_typed,
    is_full_match,
)
from quadframes.functions.terms import is_blank, is_blank_node, object_term

TRIPLE_COLUMNS = ("s", "p", "o", "dt", "lang")
STATEMENT_COLUMNS = (*TRIPLE_COLUMNS, "g")


def statements(quads: DataFrame) -> DataFrame:
    """Return the distinct statements."""
    return quads.select(*STATEMENT_COLUMNS).distinct()


def triples(quads: DataFrame) -> DataFrame:
    """Return the distinct triples across all graphs."""
    return quads.select(*TRIPLE_COLUMNS).distinct()


def links(quads: DataFrame) -> DataFrame:
    """Return the distinct ``(s, p, o)`` rows whose object is a resource, across all graphs."""
    return quads.filter(F.col("dt").isNull()).select("s", "p", "o").distinct()


def has_required_terms() -> Column:
    """Check whether a row has a subject, a predicate and an object."""
    return F.col("s").isNotNull() & F.col("p").isNotNull() & F.col("o").isNotNull()


def has_invalid_iri() -> Column:
    """Check whether a row has an invalid IRI, ignoring nulls, blank nodes and literal values."""
    is_valid = (
        is_valid_resource(F.col("s"))
        & is_valid_iri(F.col("p"))
        & F.coalesce(is_valid_iri(F.col("dt")), is_valid_resource(F.col("o")))
        & is_valid_resource(F.col("g"))
    )
    return is_valid.eqNullSafe(False)


def is_valid_statement() -> Column:
    """Check whether a row can be stored and exported."""
    return has_required_terms() & ~has_invalid_iri()


def has_blank_node() -> Column:
    """Check whether a row's subject or object is a blank node."""
    return is_blank(F.col("s")) | is_blank_node(object_term())


def serialization_error() -> Column:
    """Return the reason a row cannot be serialized, or null if it can.

    Checks blank node labels and language tags in addition to statement validity.
    """
    resources = F.col("s"), F.when(F.col("dt").isNull(), F.col("o")), F.col("g")
    s, o, g = (
        is_blank(text) & ~is_full_match(text, BLANK_NODE_PATTERN) for text in resources
    )
    return (
        F.when(~has_required_terms(), "missing_term")
        .when(has_invalid_iri(), "invalid_iri")
        .when(s | o | g, "invalid_label")
        .when(
            F.col("dt").isNotNull()
            & ~is_full_match(F.col("lang"), LANGUAGE_TAG_PATTERN),
            "invalid_tag",
        )
    )


def with_validation_errors(quads: DataFrame) -> DataFrame:
    """Add a ``faults`` array of each row's validation errors (``invalid_iri``, ``ill_typed``)."""
    invalid_iri = F.when(has_invalid_iri(), "invalid_iri")
    ill_typed = F.when(is_ill_typed(object_term()), "ill_typed")
    return quads.withColumn("faults", F.array_compact(F.array(invalid_iri, ill_typed)))


def skolemize_graphs(df: DataFrame, column: str = "g") -> DataFrame:
    """Replace blank graph names with IRIs and set ``was_blank``. Subjects and objects are unchanged."""
    graph = F.col(column)
    return df.withColumn("was_blank", is_blank(graph).eqNullSafe(True)).withColumn(
        column, graph_iri(graph)
    )


def canonicalize_numbers(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Set each named column to the canonical lexical form of the given term.

    Passing ``{"o": object_term()}`` overwrites the object column of a statement table, so equal
    numbers of the same datatype become the same term.
    """
    return df.withColumns(
        {name: canonical_text(value) for name, value in columns.items()}
    )
