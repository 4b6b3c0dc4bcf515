"""Conversion between RDF literals and native Spark values.

Spark's casts are more lenient than XML Schema: they accept ``yes`` as a boolean, ``1d`` as a double
and ``2020`` as a timestamp. Each parser therefore validates the datatype and lexical form first.
Invalid values become null instead of raising, and no parser depends on the session time zone.
"""

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    ByteType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    IntegralType,
    LongType,
    ShortType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from quadframes import vocabulary as V
from quadframes.functions.terms import is_literal, term

INTEGER_TYPES = tuple(V.INTEGER_RANGES)
FLOATING_TYPES = (V.XSD_FLOAT, V.XSD_DOUBLE)
CHECKED_TYPES = (
    *INTEGER_TYPES,
    V.XSD_DECIMAL,
    *FLOATING_TYPES,
    V.XSD_BOOLEAN,
    V.XSD_DATE_TIME,
)

# Lexical forms allowed by XML Schema.
INTEGER_PATTERN = r"[+-]?[0-9]+"
DECIMAL_PATTERN = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)"
FLOATING_PATTERN = rf"{DECIMAL_PATTERN}(?:[eE]{INTEGER_PATTERN})?|-?INF|NaN"
LOCAL_DATETIME_PATTERN = (
    r"(?!0000)\d{4}-\d\d-\d\dT(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d+)?"
)
TIMEZONE_PATTERN = r"(?:Z|[+-](?:(?:0\d|1[0-3]):[0-5]\d|14:00))"

LANGUAGE_TAG_PATTERN = r"[a-zA-Z]++(?:-[a-zA-Z0-9]++)*+"

# XSD datatype used to encode each Spark type.
SPARK_TO_XSD_TYPES = {
    StringType: V.XSD_STRING,
    BooleanType: V.XSD_BOOLEAN,
    ByteType: V.XSD_BYTE,
    ShortType: V.XSD_SHORT,
    IntegerType: V.XSD_INT,
    LongType: V.XSD_LONG,
    DecimalType: V.XSD_DECIMAL,
    FloatType: V.XSD_FLOAT,
    DoubleType: V.XSD_DOUBLE,
    DateType: V.XSD_DATE,
    TimestampType: V.XSD_DATE_TIME,
    TimestampNTZType: V.XSD_DATE_TIME,
}

_WIDEST_INTEGER_TYPE = "decimal(38,0)"
_UTC_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'"


def is_full_match(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches. A ``$`` anchor would allow a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def _integer_limit(dt: Column, bound_index: int) -> Column:
    """Return the lower (0) or upper (1) bound of an integer datatype, or null if unbounded."""
    entries = ", ".join(
        f"'{name}', CAST('{bounds[bound_index]}' AS {_WIDEST_INTEGER_TYPE})"
        for name, bounds in V.INTEGER_RANGES.items()
        if bounds[bound_index] is not None
    )
    return F.try_element_at(F.expr(f"map({entries})"), dt)


def is_integer(value: Column) -> Column:
    """Check whether a term is a well-formed integer within the range of its datatype."""
    text, dt = value["text"], value["dt"]
    low = _integer_limit(dt, 0)
    high = _integer_limit(dt, 1)
    parsed = text.try_cast(_WIDEST_INTEGER_TYPE)
    is_negative = text.startswith("-")
    # A value that overflows the cast exceeds every finite bound in the direction of its sign.
    above_low = low.isNull() | F.coalesce(parsed >= low, ~is_negative)
    below_high = high.isNull() | F.coalesce(parsed <= high, is_negative)
    return (
        dt.isin(*INTEGER_TYPES)
        & is_full_match(text, INTEGER_PATTERN)
        & above_low
        & below_high
    )


def is_decimal(value: Column) -> Column:
    """Check whether a term is a well-formed ``xsd:decimal``."""
    return (value["dt"] == V.XSD_DECIMAL) & is_full_match(
        value["text"], DECIMAL_PATTERN
    )


def is_floating(value: Column) -> Column:
    """Check whether a term is a well-formed float or double, including infinities and NaN."""
    return value["dt"].isin(*FLOATING_TYPES) & is_full_match(
        value["text"], FLOATING_PATTERN
    )


def is_numeric(value: Column) -> Column:
    """Check whether a term is a well-typed literal of any numeric datatype."""
    return is_decimal(value) | is_floating(value) | is_integer(value)


def is_ill_typed(value: Column) -> Column:
    """Check whether a literal is invalid for its datatype. Unknown datatypes are not flagged."""
    is_valid = (
        is_numeric(value) | boolean(value).isNotNull() | instant(value).isNotNull()
    )
    return is_literal(value) & value["dt"].isin(*CHECKED_TYPES) & ~is_valid


def finite_or_null(column: Column) -> Column:
    """Replace NaN and infinite doubles with null."""
    return F.when(F.abs(column) <= sys.float_info.max, column)


def number(value: Column) -> Column:
    """Parse a numeric literal as the nearest double, or return null if invalid or non-finite."""
    return F.when(is_numeric(value), finite_or_null(value["text"].try_cast("double")))


def boolean(value: Column) -> Column:
    """Parse an ``xsd:boolean`` literal."""
    text = value["text"]
    parsed = F.when(text.isin("true", "1"), True).when(text.isin("false", "0"), False)
    return F.when(value["dt"] == V.XSD_BOOLEAN, parsed)


def instant(value: Column) -> Column:
    """Parse an ``xsd:dateTime``, truncated to microseconds. Assume UTC if it has no offset."""
    text = value["text"]
    zoned_text = F.when(
        is_full_match(text, LOCAL_DATETIME_PATTERN + TIMEZONE_PATTERN), text
    ).when(is_full_match(text, LOCAL_DATETIME_PATTERN), F.concat(text, F.lit("Z")))
    return F.when(value["dt"] == V.XSD_DATE_TIME, zoned_text.try_cast("timestamp"))


def decode(value: Column, target_type: DataType) -> Column:
    """Decode a literal to a Spark type, returning null on a type mismatch or if it does not fit.

    Any integer datatype decodes to any integer width, because endpoints often report them all as
    ``xsd:integer``. Decimal targets with nonzero scale also accept decimals, rounding half away
    from zero.
    """
    match target_type:
        case BooleanType():
            return boolean(value)
        case TimestampType():
            return instant(value)
        case StringType():
            is_compatible = is_literal(value)
        case IntegralType() | DecimalType(scale=0):
            is_compatible = is_integer(value)
        case DecimalType():
            is_compatible = is_decimal(value) | is_integer(value)
        case FloatType() | DoubleType():
            is_compatible = is_numeric(value)
        case _:
            raise TypeError(f"literals cannot be read as {target_type.simpleString()}")
    return F.when(is_compatible, value["text"].try_cast(target_type))


def encode(column: Column, source_type: DataType) -> Column:
    """Encode a native value as a literal that round-trips, preserving nulls."""
    if type(source_type) not in SPARK_TO_XSD_TYPES:
        raise TypeError(f"{source_type.simpleString()} has no RDF datatype")
    match source_type:
        case FloatType() | DoubleType():
            text = F.replace(column.cast("string"), F.lit("Infinity"), F.lit("INF"))
        case TimestampType() | TimestampNTZType():
            # Unlike date_format, to_csv accepts an explicit time zone option.
            formats = {
                "timestampFormat": _UTC_TIMESTAMP_FORMAT,
                "timestampNTZFormat": _UTC_TIMESTAMP_FORMAT,
            }
            text = F.to_csv(F.struct(column), {"timeZone": "UTC", **formats})
        case _:
            text = column.try_cast("string")
    return F.when(
        column.isNotNull(), term(text, F.lit(SPARK_TO_XSD_TYPES[type(source_type)]))
    )
