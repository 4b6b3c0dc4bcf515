import math
from datetime import UTC, datetime
from decimal import Decimal
from fractions import Fraction
from urllib.parse import quote

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, BooleanType, ByteType, DecimalType, FloatType

from quadframes.functions import iris, literals
from quadframes.functions.canonical import canonical_text
from quadframes.functions.ordering import term_sort_keys
from quadframes.functions.terms import TERM_SCHEMA, Term, literal
from quadframes.functions.text import contains_ignore_case, language_matches
from quadframes.operators.solutions import order_by
from quadframes.vocabulary import XSD
from tests.support import collect_column, make_df, rows


def apply(column_fn, cases):
    """Apply a column function to each (text, XSD type name) case and return results by case."""
    df = make_df(
        f"value {TERM_SCHEMA}",
        [(literal(text, XSD + xsd_type),) for text, xsd_type in cases],
    )
    return dict(zip(cases, collect_column(df, column_fn(F.col("value"))), strict=True))


def test_number_requires_numeric_datatype_valid_lexical_form_and_finite_value():
    expected = {
        ("+007", "integer"): 7.0,
        ("1" + "0" * 39, "integer"): 1e39,
        ("-" + "9" * 40, "negativeInteger"): -1e40,
        ("-" + "9" * 40, "nonNegativeInteger"): None,
        ("9" * 40, "long"): None,
        ("0" * 50 + "127", "byte"): 127.0,
        ("128", "byte"): None,
        ("-0", "nonNegativeInteger"): 0.0,
        ("0", "positiveInteger"): None,
        ("18446744073709551615", "unsignedLong"): 2.0**64,
        ("18446744073709551616", "unsignedLong"): None,
        ("1.0", "integer"): None,
        (" 1", "integer"): None,
        ("1\n", "integer"): None,
        ("١", "integer"): None,
        ("5.", "decimal"): 5.0,
        ("1e2", "decimal"): None,
        (".5E+1", "float"): 5.0,
        ("1d", "double"): None,
        ("1e999", "double"): None,
        ("NaN", "double"): None,
        ("12", "string"): None,
    }
    assert apply(literals.number, expected) == expected


def test_instant_applies_offset_and_defaults_to_utc():
    expected = {
        "2020-12-04T11:47:06.127+01:00": datetime(2020, 12, 4, 10, 47, 6, 127000, UTC),
        "2020-01-01T00:00:00": datetime(2020, 1, 1, tzinfo=UTC),
        "1969-12-31T23:59:59.9999999999Z": datetime(
            1969, 12, 31, 23, 59, 59, 999999, UTC
        ),
        "2020-01-01T14:00:00+14:00": datetime(2020, 1, 1, tzinfo=UTC),
        "2020-01-01T00:00:00+14:01": None,
        "2021-02-29T00:00:00Z": None,
        "2020-01-01T24:00:00Z": None,
        "2020-01-01 00:00:00": None,
        "2020": None,
    }
    actual = apply(literals.instant, [(text, "dateTime") for text in expected])
    assert list(actual.values()) == list(expected.values())


@pytest.mark.parametrize(
    ("target", "expected"),
    [
        (
            ByteType(),
            {("4", "integer"): 4, ("300", "integer"): None, ("4", "decimal"): None},
        ),
        (
            DecimalType(38, 0),
            {("9" * 38, "integer"): 10**38 - 1, ("9" * 39, "integer"): None},
        ),
        (
            DecimalType(18, 2),
            {("-1.005", "decimal"): Decimal("-1.01"), ("1", "double"): None},
        ),
        (FloatType(), {("-INF", "double"): -math.inf, ("1e39", "double"): math.inf}),
        (
            BooleanType(),
            {("0", "boolean"): False, ("TRUE", "boolean"): None, ("1", "int"): None},
        ),
    ],
    ids=str,
)
def test_decode_returns_null_for_incompatible_values(target, expected):
    assert apply(lambda value: literals.decode(value, target), expected) == expected


def test_only_known_datatypes_can_be_ill_typed():
    expected = {
        ("yes", "boolean"): True,
        ("INF", "float"): False,
        ("soon", "duration"): False,
    }
    assert apply(literals.is_ill_typed, expected) == expected


def test_encode_decode_round_trip():
    df = make_df(
        "a string, b boolean, c tinyint, d smallint, e int, f bigint, g decimal(20,10), h float, "
        "i double, j timestamp",
        [
            (
                "  pad ",
                True,
                -128,
                5,
                234,
                -(2**63),
                Decimal("1E-10"),
                1.26,
                2e23,
                None,
            ),
            (
                "",
                False,
                0,
                0,
                0,
                0,
                Decimal(0),
                -math.inf,
                5e-324,
                datetime(2024, 4, 6, 16, 15, tzinfo=UTC),
            ),
            (None,) * 10,
        ],
    )
    round_trip_cols = [
        literals.decode(literals.encode(F.col(f.name), f.dataType), f.dataType)
        for f in df.schema
    ]
    assert rows(df.select(*round_trip_cols)) == rows(df)


def test_encode_writes_timestamps_in_utc_and_rejects_unsupported_types(spark):
    # This timestamp falls in the session time zone's daylight saving gap.
    df = spark.sql(
        "SELECT TIMESTAMP_NTZ '2024-10-06 02:30:00' AS t, DATE '2024-03-01' AS d"
    )
    text_cols = [literals.encode(F.col(f.name), f.dataType)["text"] for f in df.schema]
    assert rows(df.select(*text_cols)) == [
        ("2024-10-06T02:30:00.000000Z", "2024-03-01")
    ]
    with pytest.raises(TypeError):
        literals.encode(F.col("t"), BinaryType())


def test_canonical_lexical_forms():
    expected = {
        ("+007", "integer"): "7",
        ("-000", "int"): "0",
        ("0300", "byte"): "0300",
        ("abc", "integer"): "abc",
        ("1.50", "decimal"): "1.5",
        ("50", "decimal"): "50.0",
        ("-.5", "decimal"): "-0.5",
        ("-0.00", "decimal"): "0.0",
        ("120", "double"): "1.2E2",
        ("0.01", "double"): "1.0E-2",
        ("-012.50e+03", "double"): "-1.25E4",
        ("-0e5", "double"): "0.0E0",
        ("10e99999999999999999999", "double"): "1.0E100000000000000000000",
        ("-INF", "double"): "-INF",
        ("1.50", "float"): "1.50",
    }
    assert apply(canonical_text, expected) == expected


def test_canonical_text_handles_carry_in_arbitrary_length_exponents():
    exponents = [
        0,
        7,
        *(
            10**digits + offset
            for digits in (12, 13, 50)
            for offset in (-2, -1, 0, 1, 77)
        ),
    ]
    expected = {
        (
            f"{mantissa}e{sign * exponent:+060d}",
            "double",
        ): f"1.2E{sign * exponent + shift}"
        for mantissa, shift in {"1.2": 0, "120": 2, "0.012": -2}.items()
        for sign in (1, -1)
        for exponent in exponents
    }
    assert apply(canonical_text, expected) == expected


@settings(max_examples=4, deadline=None, database=None)
@given(
    st.sets(
        st.from_regex(r"[+-]?[0-9]{1,45}(\.[0-9]{0,45})?(e-?[0-9])?", fullmatch=True),
        min_size=20,
    )
)
def test_canonical_text_preserves_value_and_is_idempotent(texts):
    cases = [
        (text, xsd_type)
        for text in texts
        for xsd_type in ("integer", "decimal", "double")
    ]
    first_pass = apply(canonical_text, cases)
    assert all(
        Fraction(text) == Fraction(result) for (text, _), result in first_pass.items()
    )
    second_pass = apply(
        canonical_text,
        [(result, xsd_type) for (_, xsd_type), result in first_pass.items()],
    )
    assert all(text == result for (text, _), result in second_pass.items())


def test_keys_are_percent_encoded_into_valid_iris():
    keys = [chr(code) for code in range(200)] + ["", "a b+c", "%7E", "é😀"]
    df = make_df("key string", zip(keys))
    iri_col = iris.mint_iri("urn:k:", F.col("key"))
    assert collect_column(df, iri_col) == [
        "urn:k:" + quote(key, safe="") for key in keys
    ]
    assert all(collect_column(df, iris.is_valid_iri(iri_col)))


def test_valid_iri_requires_colon_and_no_forbidden_characters():
    invalid = ["", "plain", *(f"a:b{char}" for char in '<>"{}|^`\\ \n\0')]
    df = make_df("iri string", zip([":", "http://é/?a=[1],'2'", *invalid]))
    assert collect_column(df, iris.is_valid_iri(F.col("iri"))) == [True, True] + [
        False
    ] * len(invalid)


def test_text_predicates_use_ascii_only_case_folding():
    df = make_df("text string", zip(["EN", "en-GB", "enm", "a\nVELb", "ｖｅｌ"]))
    assert collect_column(df, language_matches(F.col("text"), "en")) == [
        True,
        True,
        False,
        False,
        False,
    ]
    assert collect_column(df, contains_ignore_case(F.col("text"), "vel")) == [
        False,
        False,
        False,
        True,
        False,
    ]


def test_terms_sort_by_kind_and_then_by_value():
    expected = [
        None,
        Term("_:z"),
        Term("A:a"),
        literal("+0", XSD + "double"),
        literal("-0", XSD + "double"),
        literal("9", XSD + "byte"),
        literal("1e1", XSD + "double"),
        literal("2020-01-01T09:00:00+10:00", XSD + "dateTime"),
        literal("2020-01-01T00:00:00Z", XSD + "dateTime"),
        literal("-INF", XSD + "double"),
        literal("\uffff"),
        literal("😀"),
    ]
    df = make_df(f"value {TERM_SCHEMA}", zip(reversed(expected)))
    assert (
        collect_column(order_by(df, term_sort_keys(F.col("value"))), "value")
        == expected
    )
