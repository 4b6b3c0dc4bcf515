"""Serialize terms and statements as SPARQL CSV, SPARQL JSON and SPARQL Update text."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from quadframes.functions.canonical import canonical_text
from quadframes.functions.iris import graph_iri
from quadframes.functions.terms import (
    blank_label,
    is_blank,
    is_blank_node,
    is_literal,
    object_term,
)
from quadframes.vocabulary import XSD_STRING

CSV_LINE_END = "\r\n"

# SPARQL string escape sequences. The backslash must come first to avoid double escaping.
STRING_ESCAPES = {
    "\\": "\\\\",
    "\t": "\\t",
    "\n": "\\n",
    "\r": "\\r",
    "\b": "\\b",
    "\f": "\\f",
    '"': '\\"',
    "'": "\\'",
}

# Template fragments for update requests, including their exact whitespace.
COMMAND_OPEN = {"add": "INSERT DATA \n{ \n", "remove": "DELETE DATA \n{ \n"}
COMMAND_CLOSE = "}"
COMMAND_SEPARATOR = "; "
GRAPH_OPEN = "    GRAPH <%s> { \n"
OWN_GRAPH_CLOSE = "    }\n"
LISTED_GRAPH_CLOSE = " } \n"
CLEAR_EVERYTHING = "CLEAR ALL"
CLEAR_DEFAULT_GRAPH = "CLEAR DEFAULT; "
CLEAR_NAMED_GRAPH = "CLEAR GRAPH <%s>; "


def _wrap(prefix: str, text: Column, suffix: str) -> Column:
    return F.concat(F.lit(prefix), text, F.lit(suffix))


def csv_cell(value: Column) -> Column:
    """Format a term as a CSV field with canonical numbers and minimal quoting; empty if unbound.

    Spark's CSV writer is unsuitable: it rewrites line endings inside fields and drops empty lines.
    """
    text = value["text"]
    quoted = _wrap('"', F.replace(text, F.lit('"'), F.lit('""')), '"')
    return (
        F.when(text.isNull(), "")
        .when(text.rlike('[,"\r\n]'), quoted)
        .when(is_literal(value), canonical_text(value))
        .otherwise(text)
    )


def format_csv_line(values: Sequence[Column]) -> Column:
    """Format one result row as CSV, without the line terminator."""
    return F.concat_ws(",", *(csv_cell(value) for value in values))


def to_json_term(value: Column) -> Column:
    """Convert a term to a struct whose non-null fields form its SPARQL JSON object."""
    text = value["text"]
    dt = value["dt"]
    lang = value["lang"]
    is_bnode = is_blank_node(value)
    return F.struct(
        F.when(is_literal(value), "literal")
        .when(is_bnode, "bnode")
        .otherwise("uri")
        .alias("type"),
        F.when(is_bnode, blank_label(text)).otherwise(text).alias("value"),
        F.when(is_literal(value), lang).alias("xml:lang"),
        F.when(lang.isNull() & (dt != XSD_STRING), dt).alias("datatype"),
    )


def to_json_binding(names: Column, values: Column) -> Column:
    """Build a result's JSON binding map from parallel arrays, omitting unbound variables."""
    bound = F.map_filter(
        F.map_from_arrays(names, values), lambda _, value: value.isNotNull()
    )
    return F.transform_values(bound, lambda _, value: to_json_term(value))


def format_json(value: Column) -> Column:
    """Serialize a struct or map as single-line JSON, omitting null fields."""
    return F.to_json(value, {"ignoreNullFields": "true"})


def format_resource(resource: Column) -> Column:
    """Format a resource as ``_:label`` or ``<iri>``."""
    return F.when(is_blank(resource), resource).otherwise(_wrap("<", resource, ">"))


def format_term(value: Column) -> Column:
    """Format a term in SPARQL syntax. Literals with no language tag always include the datatype."""
    escaped = value["text"]
    for character, escape in STRING_ESCAPES.items():
        escaped = F.replace(escaped, F.lit(character), F.lit(escape))
    suffix = F.coalesce(
        F.concat(F.lit("@"), value["lang"]), _wrap("^^<", value["dt"], ">")
    )
    literal = F.concat(_wrap('"', escaped, '"'), suffix)
    return F.when(is_literal(value), literal).otherwise(format_resource(value["text"]))


def format_statement_line() -> Column:
    """Format a statement row as ``subject <predicate> object . ``, without the line terminator."""
    subject = format_resource(F.col("s"))
    predicate = _wrap(" <", F.col("p"), "> ")
    return F.concat(subject, predicate, format_term(object_term()), F.lit(" . "))


def format_graph_open(graph: Column) -> Column:
    """Format the opening line of a named graph's ``GRAPH`` block."""
    prefix, suffix = GRAPH_OPEN.split("%s")
    return _wrap(prefix, graph_iri(graph), suffix)


def format_statement_block() -> Column:
    """Format a statement row as complete lines, in a ``GRAPH`` block if it has a named graph."""
    graph = F.col("g")
    close = F.when(graph.isNotNull(), OWN_GRAPH_CLOSE)
    return F.concat_ws(
        "", format_graph_open(graph), format_statement_line(), F.lit("\n"), close
    )


def format_command_open(op: Column) -> Column:
    """Return the opening of ``INSERT DATA`` for ``add``, or of ``DELETE DATA`` for ``remove``."""
    return F.when(op == "add", COMMAND_OPEN["add"]).otherwise(COMMAND_OPEN["remove"])
