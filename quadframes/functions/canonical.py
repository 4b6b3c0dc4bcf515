"""Canonical lexical forms of numeric literals.

Numbers are normalized as digit strings instead of being cast, so results are exact at any length.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from quadframes.functions.literals import is_decimal, is_floating, is_integer
from quadframes.vocabulary import XSD_DOUBLE

_DIGITS = "0123456789"

# Trailing exponent digits adjusted numerically. Any carry is applied to the rest as a string.
_TAIL_DIGITS = 12


def canonical_text(value: Column) -> Column:
    """Canonicalize a well-typed integer, decimal or double, leaving any other text unchanged.

    ``+007`` becomes ``7``, the decimal ``1.50`` becomes ``1.5`` and the double ``120`` ``1.2E2``.
    """
    text = value["text"]
    is_double = (
        (value["dt"] == XSD_DOUBLE)
        & is_floating(value)
        & ~text.isin("INF", "-INF", "NaN")
    )
    return (
        F.when(is_integer(value), _canonicalize_integer(text))
        .when(is_decimal(value), _canonicalize_decimal(text))
        .when(is_double, _canonicalize_double(text))
        .otherwise(text)
    )


def _sign(text: Column) -> Column:
    return F.when(text.startswith("-"), "-").otherwise("")


def _is_zero(text: Column) -> Column:
    return F.ltrim(text, F.lit("+-0.")) == ""


def _integer_digits(text: Column) -> Column:
    """Return the digits before the decimal point, without the sign or leading zeros."""
    return F.ltrim(F.substring_index(text, ".", 1), F.lit("+-0"))


def _fraction_digits(text: Column) -> Column:
    return F.regexp_extract(text, r"\.([0-9]*)", 1)


def _zero_if_empty(digits: Column) -> Column:
    return F.when(digits == "", "0").otherwise(digits)


def _canonicalize_integer(text: Column) -> Column:
    return F.when(_is_zero(text), "0").otherwise(
        F.concat(_sign(text), _integer_digits(text))
    )


def _canonicalize_decimal(text: Column) -> Column:
    integer_part = _zero_if_empty(_integer_digits(text))
    fraction = _zero_if_empty(F.rtrim(_fraction_digits(text), F.lit("0")))
    canonical = F.concat(_sign(text), integer_part, F.lit("."), fraction)
    return F.when(_is_zero(text), "0.0").otherwise(canonical)


def _increment_or_decrement(
    digits: Column, wrap_from: str, wrap_to: str, digit_map: str
) -> Column:
    """Add or subtract one: wrap trailing ``wrap_from`` digits and adjust the preceding digit."""
    rev_prefix = F.ltrim(F.reverse(digits), F.lit(wrap_from))
    adjusted = F.overlay(
        rev_prefix, F.translate(F.left(rev_prefix, F.lit(1)), _DIGITS, digit_map), 1
    )
    return F.rpad(F.reverse(adjusted), F.length(digits), wrap_to)


def _shift_exponent(text: Column, shift: Column) -> Column:
    """Add a 32-bit shift to a double's arbitrary-length exponent."""
    digits = F.regexp_extract(text, r"[eE][+-]?0*+([0-9]*)", 1)
    is_negative = text.rlike("[eE]-")
    sign = F.when(is_negative, -1).otherwise(1)
    tail = (
        F.concat(F.lit("0"), F.right(digits, F.lit(_TAIL_DIGITS))).cast("bigint")
        + sign * shift
    )
    head = F.concat(F.lit("0"), F.left(digits, F.length(digits) - _TAIL_DIGITS))
    adjusted_head = F.array(
        _increment_or_decrement(head, "0", "9", "9012345678"),
        head,
        _increment_or_decrement(head, "9", "0", "1234567890"),
    )[F.floor(tail / 10**_TAIL_DIGITS) + 1]
    magnitude = F.concat(
        adjusted_head,
        F.lpad(F.pmod(tail, F.lit(10**_TAIL_DIGITS)).cast("string"), _TAIL_DIGITS, "0"),
    )
    long_exponent = F.concat(
        F.when(is_negative, "-").otherwise(""), F.ltrim(magnitude, F.lit("0"))
    )
    return F.when(
        F.length(digits) <= _TAIL_DIGITS, (sign * tail).cast("string")
    ).otherwise(long_exponent)


def _canonicalize_double(text: Column) -> Column:
    """Format a double in scientific notation, with one digit before the decimal point."""
    mantissa = F.regexp_extract(text, r"\A[^eE]*", 0)
    fraction = _fraction_digits(mantissa)
    digits = F.ltrim(F.replace(mantissa, F.lit(".")), F.lit("+-0"))
    canonical = F.concat(
        _sign(text),
        F.substring(digits, 1, 1),
        F.lit("."),
        _zero_if_empty(F.rtrim(F.substr(digits, F.lit(2)), F.lit("0"))),
        F.lit("E"),
        _shift_exponent(text, F.length(digits) - F.length(fraction) - 1),
    )
    return F.when(_is_zero(mantissa), "0.0E0").otherwise(canonical)
