"""Parse the SPARQL Query Results XML Format with Spark's built-in XML parser.

Schemas are explicit because inference would read ``007`` as 7 and a single binding as a struct
instead of an array.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from quadframes.functions.terms import BLANK_PREFIX, is_whitespace, term
from quadframes.vocabulary import RDF_LANG_STRING, XSD_STRING

# An XML comment inside a literal splits its text, so the value is read as an array of fragments.
_LITERAL = "struct<_VALUE:array<string>,_datatype:string,_lang:string>"
_BINDING = (
    f"struct<_name:string,uri:string,bnode:string,literal:{_LITERAL},triple:string>"
)
RESULT_SCHEMA = f"binding array<{_BINDING}>"
DOCUMENT_SCHEMA = (
    "head struct<variable:array<struct<_name:string>>>, boolean string, "
    f"results struct<result:array<struct<{RESULT_SCHEMA}>>>, _broken string"
)
XML_OPTIONS = {"ignoreSurroundingSpaces": "false", "ignoreNamespace": "true"}

# The parser accepts any root and stops at its end tag. These patterns also require a `sparql` root
# with no invalid content around it. Possessive quantifiers keep matching linear in time.
_SPACE = r"[ \t\r\n]"
_DECLARATION_ATTRIBUTE = (
    rf"""{_SPACE}++\w++{_SPACE}*+={_SPACE}*+(?:"[\w.-]++"|'[\w.-]++')"""
)
_DECLARATION = rf"<\?xml(?:{_DECLARATION_ATTRIBUTE})++{_SPACE}*+\?>"
_COMMENT_OR_PI = r"<!--(?:[^-]++|-(?!-))*+-->|<\?(?!(?i:xml)[\s?]).*?\?>"
_XML_MISC = rf"(?:{_SPACE}++|{_COMMENT_OR_PI})*+"
_DOCTYPE = r"<!DOCTYPE[^\[>]*+(?>\[.*?\]\s*+>|>)"
_ROOT = r"(?<root>(?:[\w.-]++:)?sparql)"
_ATTRIBUTES = r"""(?:\s++[^\s=/>]++\s*+=\s*+(?:"[^"]*+"|'[^']*+'))*+\s*+"""
_CONTENT = (
    rf"(?:[^<]++|<(?![!?]|/\k<root>[\s>])|<!\[CDATA\[.*?\]\]>|{_COMMENT_OR_PI})*+"
)
_PROLOG = rf"(?s)\A\ufeff?(?:{_DECLARATION})?{_XML_MISC}(?:{_DOCTYPE}{_XML_MISC})?"
_SINGLE_DOCUMENT = (
    rf"{_PROLOG}<{_ROOT}{_ATTRIBUTES}(?:/>|>{_CONTENT}</\k<root>\s*+>){_XML_MISC}\z"
)
_STANDARD_START = rf"{_PROLOG}<sparql{_ATTRIBUTES}>"
_NONSTANDARD_END = rf"</sparql(?!>{_SPACE}*+\z)"


def _may_be_single_document(body: Column) -> Column:
    """Check for a single document, scanning tag by tag only if the layout is nonstandard."""
    has_standard_layout = body.rlike(_STANDARD_START) & ~body.rlike(_NONSTANDARD_END)
    # XML forbids these two characters, but the parser only rejects them in byte input.
    has_valid_chars = ~body.contains("\ufffe") & ~body.contains("\uffff")
    return has_valid_chars & (has_standard_layout | body.rlike(_SINGLE_DOCUMENT))


def parse_document(body: Column) -> Column:
    """Parse a body as one complete document. Malformed input yields null or sets ``_broken``."""
    options = {
        **XML_OPTIONS,
        "mode": "PERMISSIVE",
        "columnNameOfCorruptRecord": "_broken",
    }
    return F.when(
        _may_be_single_document(body), F.from_xml(body, DOCUMENT_SCHEMA, options)
    )


def is_malformed(document: Column) -> Column:
    """Return whether ``parse_document`` failed."""
    return document.isNull() | document["_broken"].isNotNull()


def get_variable_names(document: Column) -> Column:
    """Return a document's variable names in declaration order."""
    return F.coalesce(F.array_compact(document["head"]["variable"]["_name"]), F.array())


def has_nested_triple(result: Column) -> Column:
    """Return whether any binding in a ``result`` element contains a triple instead of a term."""
    has_triple = F.exists(
        result["binding"], lambda binding: binding["triple"].isNotNull()
    )
    return F.coalesce(has_triple, F.lit(False))


def _blank_to_empty(text: Column) -> Column:
    """Convert null or whitespace-only text (XML formatting) to "". Other text is not trimmed."""
    return F.when(text.isNull() | is_whitespace(text), "").otherwise(text)


def _decode_binding(binding: Column) -> Column:
    uri = binding["uri"]
    bnode_label = binding["bnode"]
    literal = binding["literal"]
    has_lang = literal["_lang"].isNotNull()
    dt = F.coalesce(
        F.when(has_lang, RDF_LANG_STRING), literal["_datatype"], F.lit(XSD_STRING)
    )
    text = _blank_to_empty(F.array_join(literal["_VALUE"], ""))
    value = (
        F.when(uri.isNotNull(), term(_blank_to_empty(uri)))
        .when(
            bnode_label.isNotNull(),
            term(F.concat(F.lit(BLANK_PREFIX), _blank_to_empty(bnode_label))),
        )
        .when(literal.isNotNull(), term(text, dt, F.lower(literal["_lang"])))
    )
    return F.struct(binding["_name"].alias("name"), value.alias("term"))


def decode_result(result: Column) -> Column:
    """Decode the bindings of a ``result`` element into an array of ``(name, term)`` structs."""
    return F.coalesce(F.transform(result["binding"], _decode_binding), F.array())


def get_bound_term(bindings: Column, name: Column) -> Column:
    """Return the term from a variable's last binding, or null if it is unbound."""
    matches = F.filter(bindings, lambda binding: binding["name"] == name)
    return F.try_element_at(matches, F.lit(-1))["term"]


def get_bound_terms(bindings: Column, names: Column) -> Column:
    """Return the term bound to each variable in ``names``, with null for unbound variables."""
    return F.transform(names, lambda name: get_bound_term(bindings, name))
