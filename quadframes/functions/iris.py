"""IRI validation and construction."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from quadframes.functions.terms import blank_label, is_blank

# The characters that the SPARQL grammar does not allow between angle brackets.
FORBIDDEN_IRI_CHARS = "".join(map(chr, range(0x21))) + '<>"{}|^`\\'

# Namespace for the IRIs assigned to blank nodes used as graph names.
BLANK_GRAPH_PREFIX = "urn:nodeid:"

# Start and continuation characters allowed in SPARQL and N-Quads blank node labels.
_LABEL_START_CHARS = (
    r"A-Za-z0-9_\xC0-\xD6\xD8-\xF6\xF8-\u02FF\u0370-\u037D\u037F-\u1FFF\u200C\u200D\u2070-\u218F"
    r"\u2C00-\u2FEF\u3001-\uD7FF\uF900-\uFDCF\uFDF0-\uFFFD\x{10000}-\x{EFFFF}"
)
_LABEL_CONTINUATION_CHARS = r"\-\xB7\u0300-\u036F\u203F\u2040"
BLANK_NODE_PATTERN = rf"_:[{_LABEL_START_CHARS}](?:\.*+[{_LABEL_START_CHARS}{_LABEL_CONTINUATION_CHARS}]++)*+"

# Replacements that convert Spark's HTML form encoding to RFC 3986 percent-encoding.
_PERCENT_ENCODING_REPLACEMENTS = {"+": "%20", "*": "%2A", "%7E": "~"}

# List characters individually: Java matches such a class with one table lookup; ranges are slower.
_ALLOWED_IRI_CHARS_PATTERN = r"\A[^{}]*+\z".format(
    "".join(rf"\x{ord(c):02x}" for c in FORBIDDEN_IRI_CHARS)
)


def is_valid_iri(text: Column) -> Column:
    """Check whether a string contains a colon and no forbidden IRI characters."""
    return text.contains(":") & text.rlike(_ALLOWED_IRI_CHARS_PATTERN)


def is_valid_resource(text: Column) -> Column:
    """Check whether a string is a blank node or a valid IRI."""
    return is_blank(text) | is_valid_iri(text)


def percent_encode(text: Column) -> Column:
    """Percent-encode every UTF-8 byte as ``%XX``, except ASCII letters, digits and ``-._~``."""
    encoded = F.url_encode(text)
    for form_encoded, replacement in _PERCENT_ENCODING_REPLACEMENTS.items():
        encoded = F.replace(encoded, F.lit(form_encoded), F.lit(replacement))
    return encoded


def mint_iri(prefix: str, key: Column) -> Column:
    """Build an IRI from a key. Distinct keys produce distinct IRIs, and a null key returns null."""
    return F.concat(F.lit(prefix), percent_encode(key.cast("string")))


def graph_iri(graph: Column) -> Column:
    """Return the stored graph name: blank nodes are mapped to IRIs, other names are unchanged."""
    skolem_iri = F.concat(F.lit(BLANK_GRAPH_PREFIX), blank_label(graph))
    return F.when(is_blank(graph), skolem_iri).otherwise(graph)
