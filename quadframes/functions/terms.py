"""RDF terms as columns and as Python constants.

A term is ``(text, dt, lang)``. It is a literal when it has a datatype and a resource otherwise;
a resource is a blank node when its text starts with ``_:`` and an IRI otherwise. Two terms are
equal only if all three fields match, so ``"01"`` and ``"1"`` differ despite being equal in value.
"""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from quadframes.vocabulary import RDF_LANG_STRING, XSD_STRING

TERM_SCHEMA = "struct<text:string,dt:string,lang:string>"
BLANK_PREFIX = "_:"
WHITESPACE = " \t\r\n"


class Term(NamedTuple):
    """An RDF term in Python: a pattern or binding constant, or a value passed to a handler."""

    text: str
    dt: str | None = None
    lang: str | None = None


def literal(text: str, dt: str = XSD_STRING, lang: str | None = None) -> Term:
    """Create a literal constant. A language tag takes precedence over the datatype."""
    return Term(text, RDF_LANG_STRING, lang.lower()) if lang else Term(text, dt)


def to_constant_term(value: Term | str) -> Term:
    """Convert to a ``Term``, treating plain strings as resources so IRIs need no wrapping."""
    return Term(value) if isinstance(value, str) else Term(*value)


def null_text() -> Column:
    """Return a null column of string type."""
    return F.lit(None).cast("string")


def term(text: Column, dt: Column | None = None, lang: Column | None = None) -> Column:
    """Build a term struct from three columns. Omitting ``dt`` creates a resource."""
    return F.struct(
        text.alias("text"),
        (null_text() if dt is None else dt).alias("dt"),
        (null_text() if lang is None else lang).alias("lang"),
    )


def object_term() -> Column:
    """Return the object of a statement row as a term struct."""
    return term(F.col("o"), F.col("dt"), F.col("lang"))


def object_columns(value: Column) -> list[Column]:
    """Unpack a term into the ``o``, ``dt`` and ``lang`` columns of a statement row."""
    return [
        value["text"].alias("o"),
        value["dt"].alias("dt"),
        value["lang"].alias("lang"),
    ]


def is_blank(resource: Column) -> Column:
    """Check whether a resource string identifies a blank node."""
    return resource.startswith(BLANK_PREFIX)


def blank_label(resource: Column) -> Column:
    """Return the label of a blank node, without its prefix."""
    return F.substr(resource, F.lit(len(BLANK_PREFIX) + 1))


def is_literal(value: Column) -> Column:
    """Check whether a term is a literal."""
    return value["dt"].isNotNull()


def is_resource(value: Column) -> Column:
    """Check whether a term is bound and is an IRI or a blank node."""
    return value["text"].isNotNull() & value["dt"].isNull()


def is_blank_node(value: Column) -> Column:
    """Check whether a term is a blank node. Literals starting with ``_:`` do not match."""
    return is_resource(value) & is_blank(value["text"])


def is_iri(value: Column) -> Column:
    """Check whether a term is an IRI, without validating its syntax."""
    return is_resource(value) & ~is_blank(value["text"])


def kind(value: Column) -> Column:
    """Classify a term as ``unbound``, ``literal``, ``bnode`` or ``iri``."""
    return (
        F.when(value["text"].isNull(), "unbound")
        .when(is_literal(value), "literal")
        .when(is_blank(value["text"]), "bnode")
        .otherwise("iri")
    )


def is_term(value: Column, expected: Term | str) -> Column:
    """Check whether a term equals a constant, field by field to allow predicate pushdown."""
    text, dt, lang = to_constant_term(expected)
    return (
        (value["text"] == text)
        & value["dt"].eqNullSafe(dt)
        & value["lang"].eqNullSafe(lang)
    )


def is_whitespace(text: Column) -> Column:
    """Check whether a string is empty or contains only spaces, tabs and line endings."""
    return F.btrim(text, F.lit(WHITESPACE)) == ""
