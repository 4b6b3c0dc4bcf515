"""Sort keys for terms. Each function returns the columns to sort by, most significant first."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from quadframes.functions.literals import instant, number
from quadframes.functions.terms import is_blank, is_literal

_UNBOUND, _BLANK, _IRI, _NUMBER, _INSTANT, _OTHER_LITERAL = range(6)


def _term_kind_rank(value: Column, literal_rank: Column) -> Column:
    return (
        F.when(value["text"].isNull(), _UNBOUND)
        .when(is_literal(value), literal_rank)
        .when(is_blank(value["text"]), _BLANK)
        .otherwise(_IRI)
    )


def text_sort_keys(value: Column) -> list[Column]:
    """Return sort keys ordering by kind (unbound, blank node, IRI, literal), then by text only."""
    return [_term_kind_rank(value, F.lit(_OTHER_LITERAL)), value["text"]]


def term_sort_keys(value: Column) -> list[Column]:
    """Return total-order keys: unbound, blank nodes, IRIs, numbers, timestamps, other literals.

    Numbers and timestamps sort by value. Ties are broken by text, datatype and language tag.
    """
    # Adding zero normalizes -0.0 to 0.0, which would otherwise sort as different values.
    numeric_value = number(value) + 0.0
    timestamp = instant(value)
    literal_rank = (
        F.when(numeric_value.isNotNull(), _NUMBER)
        .when(timestamp.isNotNull(), _INSTANT)
        .otherwise(_OTHER_LITERAL)
    )
    return [
        _term_kind_rank(value, literal_rank),
        numeric_value,
        timestamp,
        value["text"],
        value["dt"],
        value["lang"],
    ]
