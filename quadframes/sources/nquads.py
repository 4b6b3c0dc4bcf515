"""Parsing and serialization of N-Quads and N-Triples, the line-based formats used for store dumps.

Each line is independent, so an uncompressed file of any size can be split across tasks.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadframes.functions.formats import STRING_ESCAPES, format_resource, format_term
from quadframes.functions.iris import BLANK_NODE_PATTERN
from quadframes.functions.literals import LANGUAGE_TAG_PATTERN
from quadframes.functions.terms import BLANK_PREFIX, blank_label, is_blank, object_term
from quadframes.vocabulary import RDF_LANG_STRING, XSD_STRING

# Line grammar. Escaped code points must not be surrogates or exceed U+10FFFF.
_NON_SURROGATE_HEX = r"(?![dD][89a-fA-F])\p{XDigit}{4}"
_CODE_POINT = (
    rf"\\(?:u|U0000){_NON_SURROGATE_HEX}|\\U00(?:0[1-9a-fA-F]|10)\p{{XDigit}}{{4}}"
)
_IRI = rf"<(?!_:)(?:[^<>\\\r\n]++|{_CODE_POINT})*+>"
_RESOURCE = rf"{_IRI}|{BLANK_NODE_PATTERN}"
_STRING = rf""""(?:[^"\\\r\n]++|\\[tbnrf"'\\]|{_CODE_POINT})*+\""""
_OBJECT = rf"({_RESOURCE})|({_STRING})(?:@({LANGUAGE_TAG_PATTERN})|\^\^({_IRI}))?"
_GAP, _PADDING = r"[ \t]*+", r"[ \t\r\n]*+"
_START = rf"\A\uFEFF?+{_PADDING}"
_STATEMENT = _GAP.join(
    [f"({_RESOURCE})", f"({_IRI})", f"(?:{_OBJECT})", f"({_RESOURCE})?", r"\."]
)
_LINE = rf"{_START}{_STATEMENT}{_GAP}(?:#[^\r\n]*+)?{_PADDING}\z"
_TOKENS = ("s", "p", "resource", "string", "lang", "dt", "g")


def format_nquads_line() -> Column:
    """Serialize a valid statement row as an N-Quads line, without a trailing newline."""
    predicate = F.concat(F.lit("<"), F.col("p"), F.lit(">"))
    subject = format_resource(F.col("s"))
    graph = format_resource(F.col("g"))
    return F.concat_ws(
        " ", subject, predicate, format_term(object_term()), graph, F.lit(".")
    )


def _unescape_segment(piece: Column) -> Column:
    code_point = F.unhex(F.lpad(F.substr(piece, F.lit(3)), 8, "0"))
    # Prepend a byte order mark so that the decoder does not consume an escaped U+FEFF as one.
    character = F.decode(F.concat(F.lit(b"\0\0\xfe\xff"), code_point), "UTF-32")
    unescaped = F.when(piece.startswith("\\u") | piece.startswith("\\U"), character)
    for literal_char, escape in STRING_ESCAPES.items():
        unescaped = unescaped.when(piece == escape, literal_char)
    return unescaped.otherwise(piece)


def _decode_token(token: Column, scope: Column | None = None) -> Column:
    """Strip a token's brackets or quotes and unescape it. Return null if the token is missing."""
    content = F.substr(token, F.lit(2), F.length(token) - 2)
    segments = F.regexp_extract_all(content, F.lit(r"\\u.{4}|\\U.{8}|\\.|[^\\]++"), 0)
    scoped = token if scope is None else F.concat(scope, F.lit("_"), blank_label(token))
    return (
        F.when(is_blank(token), scoped)
        .when(
            token.contains("\\"),
            F.array_join(F.transform(segments, _unescape_segment), ""),
        )
        .when(token != "", content)
    )


def parse_nquads(lines: DataFrame, doc_id: Column | None = None) -> DataFrame:
    """Parse the ``line`` column and append statement columns, which are null for malformed lines.

    Null, empty and comment lines are dropped. Blank node labels are preserved unless an alphanumeric
    ``doc_id`` is given to scope them: label L in document D then becomes ``_:fD_L``.
    """
    scope = None if doc_id is None else F.concat(F.lit(f"{BLANK_PREFIX}f"), doc_id)
    line = F.col("line")
    # Tokenize in one regex match by joining the groups with newlines, which no token can contain.
    replacement = "\n".join(f"${group}" for group in range(1, len(_TOKENS) + 1))
    data_lines = lines.filter(~line.rlike(rf"{_START}(?:#|\z)"))
    tokenized = data_lines.withColumn(
        "tokens", F.split(F.regexp_replace(line, _LINE, replacement), "\n")
    )
    is_match = (F.size("tokens") == len(_TOKENS)) & (
        F.array_join("tokens", "\n") != line
    )
    tokens = (
        F.when(is_match, F.get("tokens", index)).alias(name)
        for index, name in enumerate(_TOKENS)
    )
    has_lang = F.col("lang") != ""
    default_datatype = F.when(has_lang, RDF_LANG_STRING).when(
        F.col("string") != "", XSD_STRING
    )
    return tokenized.select(*lines.columns, *tokens).select(
        *lines.columns,
        _decode_token(F.col("s"), scope).alias("s"),
        _decode_token(F.col("p")).alias("p"),
        _decode_token(F.concat("resource", "string"), scope).alias("o"),
        F.coalesce(_decode_token(F.col("dt")), default_datatype).alias("dt"),
        F.when(has_lang, F.lower("lang")).alias("lang"),
        _decode_token(F.col("g"), scope).alias("g"),
    )
