"""IRIs and value ranges defined by the W3C recommendations for RDF, RDFS, OWL and XML Schema."""

XSD = "http://www.w3.org/2001/XMLSchema#"
RDF = "http://www.w3.org/1999/02/22-rdf-syntax-ns#"
RDFS = "http://www.w3.org/2000/01/rdf-schema#"
OWL = "http://www.w3.org/2002/07/owl#"

XSD_STRING = XSD + "string"
XSD_BOOLEAN = XSD + "boolean"
XSD_BYTE = XSD + "byte"
XSD_SHORT = XSD + "short"
XSD_INT = XSD + "int"
XSD_LONG = XSD + "long"
XSD_INTEGER = XSD + "integer"
XSD_DECIMAL = XSD + "decimal"
XSD_FLOAT = XSD + "float"
XSD_DOUBLE = XSD + "double"
XSD_DATE = XSD + "date"
XSD_DATE_TIME = XSD + "dateTime"

RDF_TYPE = RDF + "type"
RDF_LANG_STRING = RDF + "langString"
RDF_FIRST = RDF + "first"
RDF_REST = RDF + "rest"
RDF_NIL = RDF + "nil"

RDFS_SUB_CLASS_OF = RDFS + "subClassOf"
RDFS_SUB_PROPERTY_OF = RDFS + "subPropertyOf"
RDFS_DOMAIN = RDFS + "domain"
RDFS_RANGE = RDFS + "range"

OWL_SAME_AS = OWL + "sameAs"
OWL_INVERSE_OF = OWL + "inverseOf"
OWL_FUNCTIONAL_PROPERTY = OWL + "FunctionalProperty"

# Inclusive (min, max) bounds of each integer datatype; None means unbounded.
INTEGER_RANGES: dict[str, tuple[int | None, int | None]] = {
    XSD_INTEGER: (None, None),
    XSD_LONG: (-(2**63), 2**63 - 1),
    XSD_INT: (-(2**31), 2**31 - 1),
    XSD_SHORT: (-(2**15), 2**15 - 1),
    XSD_BYTE: (-(2**7), 2**7 - 1),
    XSD + "nonNegativeInteger": (0, None),
    XSD + "positiveInteger": (1, None),
    XSD + "nonPositiveInteger": (None, 0),
    XSD + "negativeInteger": (None, -1),
    XSD + "unsignedLong": (0, 2**64 - 1),
    XSD + "unsignedInt": (0, 2**32 - 1),
    XSD + "unsignedShort": (0, 2**16 - 1),
    XSD + "unsignedByte": (0, 2**8 - 1),
}
