"""Shared SQL fragments for the DuckDB reference queries, independent of the Spark code."""

XSD = "http://www.w3.org/2001/XMLSchema#"
RDF = "http://www.w3.org/1999/02/22-rdf-syntax-ns#"
RDFS = "http://www.w3.org/2000/01/rdf-schema#"
OWL = "http://www.w3.org/2002/07/owl#"

TRIPLE = "s, p, o, dt, lang"
STATEMENT = f"{TRIPLE}, g"
TRIPLES = f"(SELECT DISTINCT {TRIPLE} FROM quads)"
STATEMENTS = f"(SELECT DISTINCT {STATEMENT} FROM quads)"
LINKS = "(SELECT DISTINCT s, p, o FROM quads WHERE dt IS NULL)"


def select_triples(predicate: str) -> str:
    """Build a subquery for the triples of a dataset predicate, given its local name."""
    return f"(SELECT * FROM {TRIPLES} WHERE p = 'urn:x:p:{predicate}')"


def select_links(
    predicate: str, source_alias: str = "s", target_alias: str = "o"
) -> str:
    """Build a subquery for the source and target of each link with a given dataset predicate."""
    return f"""(SELECT s AS "{source_alias}", o AS "{target_alias}" FROM {LINKS} WHERE p = 'urn:x:p:{predicate}')"""


def same_statement(left: str, right: str) -> str:
    """Build a null-safe equality condition on the statement columns of two table aliases."""
    columns = STATEMENT.split(", ")
    return " AND ".join(
        f"{left}.{name} IS NOT DISTINCT FROM {right}.{name}" for name in columns
    )


def with_is_new(query: str) -> str:
    """Wrap a query to deduplicate its statements and flag those not in the store as ``is_new``."""
    return f"""
    SELECT *, NOT EXISTS (FROM quads q WHERE {same_statement("q", "r")}) AS is_new
    FROM (SELECT DISTINCT {STATEMENT} FROM ({query})) r"""


def valid_iri(expr: str) -> str:
    """Build a condition that checks whether ``expr`` is a valid IRI."""
    return rf"""(contains({expr}, ':') AND NOT regexp_matches({expr}, '[\x00-\x20<>"{{}}|^`\\]'))"""


def valid_resource(expr: str) -> str:
    """Build a condition that checks whether ``expr`` is a blank node or a valid IRI."""
    return f"(starts_with({expr}, '_:') OR {valid_iri(expr)})"


def graph_name(graph: str) -> str:
    """Build an expression for the stored graph name, skolemizing blank nodes."""
    return f"regexp_replace({graph}, '^_:', 'urn:nodeid:')"


IS_WELL_FORMED = f"""(s IS NOT NULL AND p IS NOT NULL AND o IS NOT NULL
    AND {valid_resource("s")} AND {valid_iri("p")} AND (g IS NULL OR {valid_resource("g")})
    AND if(dt IS NULL, {valid_resource("o")}, {valid_iri("dt")}))"""

# The expressions below read a term from the columns o and dt.
_INTEGER_VALUE = (
    "coalesce(TRY_CAST(o AS HUGEINT), if(starts_with(o, '-'), -1, 1) * 1e30::HUGEINT)"
)
IS_INTEGER = f"""(regexp_full_match(o, '[+-]?[0-9]+') AND CASE dt
    WHEN '{XSD}integer' THEN true
    WHEN '{XSD}long' THEN TRY_CAST(o AS BIGINT) IS NOT NULL
    WHEN '{XSD}int' THEN TRY_CAST(o AS INTEGER) IS NOT NULL
    WHEN '{XSD}short' THEN TRY_CAST(o AS SMALLINT) IS NOT NULL
    WHEN '{XSD}byte' THEN TRY_CAST(o AS TINYINT) IS NOT NULL
    WHEN '{XSD}unsignedLong' THEN TRY_CAST(o AS UBIGINT) IS NOT NULL
    WHEN '{XSD}unsignedInt' THEN TRY_CAST(o AS UINTEGER) IS NOT NULL
    WHEN '{XSD}unsignedShort' THEN TRY_CAST(o AS USMALLINT) IS NOT NULL
    WHEN '{XSD}unsignedByte' THEN TRY_CAST(o AS UTINYINT) IS NOT NULL
    WHEN '{XSD}nonNegativeInteger' THEN {_INTEGER_VALUE} >= 0
    WHEN '{XSD}positiveInteger' THEN {_INTEGER_VALUE} > 0
    WHEN '{XSD}nonPositiveInteger' THEN {_INTEGER_VALUE} <= 0
    WHEN '{XSD}negativeInteger' THEN {_INTEGER_VALUE} < 0
    ELSE false END)"""
_DECIMAL_PATTERN = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)"
IS_DECIMAL = f"(dt = '{XSD}decimal' AND regexp_full_match(o, '{_DECIMAL_PATTERN}'))"
IS_FLOATING = f"""(dt IN ('{XSD}float', '{XSD}double')
    AND regexp_full_match(o, '{_DECIMAL_PATTERN}([eE][+-]?[0-9]+)?|INF|-INF|NaN'))"""
IS_NUMERIC = f"({IS_INTEGER} OR {IS_DECIMAL} OR {IS_FLOATING})"
NUMBER = (
    f"if({IS_NUMERIC} AND isfinite(TRY_CAST(o AS DOUBLE)), TRY_CAST(o AS DOUBLE), NULL)"
)
BOOLEAN = f"if(dt = '{XSD}boolean' AND o IN ('true', 'false', '1', '0'), o IN ('true', '1'), NULL)"
_LOCAL_DATETIME_PATTERN = r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?"
_TIMEZONE_PATTERN = r"(Z|[+-](0\d:[0-5]\d|1[0-3]:[0-5]\d|14:00))"
INSTANT = f"""if(dt = '{XSD}dateTime' AND regexp_full_match(o, '{_LOCAL_DATETIME_PATTERN}{_TIMEZONE_PATTERN}?') AND o > '0001',
    TRY_CAST(o || if(regexp_full_match(o, '{_LOCAL_DATETIME_PATTERN}'), 'Z', '') AS TIMESTAMPTZ), NULL)"""

_SIGN = "if(starts_with(o, '-'), '-', '')"
_INTEGER_DIGITS = "regexp_extract(o, '^[+-]?([0-9]*)', 1)"
_FRACTION_DIGITS = r"regexp_extract(o, '\.([0-9]*)', 1)"
_SIGNIFICANT_DIGITS = f"trim({_INTEGER_DIGITS} || {_FRACTION_DIGITS}, '0')"
_EXPONENT = f"""coalesce(TRY_CAST(regexp_extract(o, '[eE](.+)', 1) AS HUGEINT), 0)
    + length({_INTEGER_DIGITS}) - 1 - length(regexp_extract({_INTEGER_DIGITS} || {_FRACTION_DIGITS}, '^0*'))"""
CANONICAL = f"""CASE
    WHEN {IS_INTEGER} THEN if({_SIGNIFICANT_DIGITS} = '', '0', {_SIGN} || ltrim({_INTEGER_DIGITS}, '0'))
    WHEN {IS_DECIMAL} THEN if({_SIGNIFICANT_DIGITS} = '', '', {_SIGN})
        || coalesce(nullif(ltrim({_INTEGER_DIGITS}, '0'), ''), '0') || '.'
        || coalesce(nullif(rtrim({_FRACTION_DIGITS}, '0'), ''), '0')
    WHEN dt = '{XSD}double' AND {IS_FLOATING} AND regexp_matches(o, '[0-9]') THEN if(
        {_SIGNIFICANT_DIGITS} = '', '0.0E0',
        {_SIGN} || {_SIGNIFICANT_DIGITS}[1] || '.' || coalesce(nullif({_SIGNIFICANT_DIGITS}[2:], ''), '0')
            || 'E' || ({_EXPONENT}))
    ELSE o END"""


def quote_csv_field(expr: str) -> str:
    """Build an expression that formats ``expr`` as a CSV field, quoting it when needed."""
    quoted = f"""'"' || replace({expr}, '"', '""') || '"'"""
    return rf"""if(regexp_matches({expr}, '[,"\r\n]'), {quoted}, {expr})"""


CSV_OBJECT = f"if({IS_NUMERIC}, {CANONICAL}, coalesce({quote_csv_field('o')}, ''))"

# Result XML is parsed with regular expressions. This handles complete and truncated bodies,
# but does not detect corruption in the middle of a body; the decoder tests cover that case.
_CDATA_PATTERN = r"<!\[CDATA\[.*?\]\]>"
_XML_CONTENT_PATTERN = f"(?:{_CDATA_PATTERN}|.)*?"
_QUOTED_VALUE_PATTERN = """["'']([^"'']*)["'']"""


def _decode_xml_text(content: str) -> str:
    return f"""coalesce(array_to_string(list_transform(
        regexp_extract_all({content}, '(?s){_CDATA_PATTERN}|&[^;]+;|[^<&]+'),
        lambda piece: CASE
            WHEN starts_with(piece, '<') THEN piece[10:-4]
            WHEN starts_with(piece, '&#x') THEN chr(('0' || piece[3:-2])::INTEGER)
            WHEN starts_with(piece, '&#') THEN chr(piece[3:-2]::INTEGER)
            WHEN piece = '&lt;' THEN '<' WHEN piece = '&gt;' THEN '>' WHEN piece = '&amp;' THEN '&'
            WHEN piece = '&quot;' THEN '"' WHEN piece = '&apos;' THEN ''''
            ELSE piece END), ''), '')"""


RESPONSE_CTES = rf"""
captured AS (
    SELECT *, regexp_replace(body, '(?s){_CDATA_PATTERN}', '', 'g') AS markup
    FROM (SELECT DISTINCT * FROM responses)),
judged AS (
    SELECT *, CASE
        WHEN status IS DISTINCT FROM 200 THEN 'http_error'
        WHEN NOT regexp_full_match(coalesce(markup, ''),
            '(?s)(<\?xml[^>]*>)?\s*<sparql.*</sparql>\s*')
            THEN 'malformed'
        WHEN regexp_matches(body, '[\x00-\x08\x0b\x0c\x0e-\x1f\x{{fffe}}\x{{ffff}}]')
            THEN 'malformed'
        WHEN NOT contains(markup, if(form = 'ask', '<boolean', '<results')) THEN 'no_answer'
        WHEN contains(markup, '<triple') THEN 'nested_triple'
        ELSE 'usable' END AS outcome
    FROM captured),
selects AS (
    SELECT doc_id, query_id, endpoint, received_at,
        regexp_extract_all(markup, '<variable name={_QUOTED_VALUE_PATTERN}', 1) AS header,
        regexp_extract_all(body, '(?s)<result/>|<result>{_XML_CONTENT_PATTERN}</result>') AS elements
    FROM judged WHERE outcome = 'usable' AND form <> 'ask'),
headers AS (
    SELECT doc_id, generate_subscripts(header, 1)::INTEGER - 1 AS var_no, unnest(header) AS variable
    FROM selects),
results AS (
    SELECT doc_id, generate_subscripts(elements, 1)::INTEGER - 1 AS row_no, unnest(elements) AS xml
    FROM selects),
bindings AS (
    SELECT doc_id, row_no, regexp_extract(xml, 'name={_QUOTED_VALUE_PATTERN}', 1) AS variable,
        regexp_extract(arg_max(xml, place),
            '(?s)^[^>]*>\s*<(uri|bnode|literal)([^>]*?)(?:/>|>({_XML_CONTENT_PATTERN})</)',
            ['tag', 'attributes', 'content']) AS element
    FROM (
        SELECT doc_id, row_no, generate_subscripts(found, 1) AS place, unnest(found) AS xml
        FROM (
            SELECT *, regexp_extract_all(xml, '(?s)<binding [^>]*/>|<binding {_XML_CONTENT_PATTERN}</binding>')
                AS found
            FROM results))
    GROUP BY doc_id, row_no, variable),
terms AS (
    SELECT doc_id, row_no, variable, replace(element.tag, 'uri', 'iri') AS kind,
        if(kind = 'bnode', '_:', '')
            || regexp_replace({_decode_xml_text("element.content")}, '^[ \t\r\n]*$', '') AS o,
        nullif(lower(regexp_extract(element.attributes, 'xml:lang={_QUOTED_VALUE_PATTERN}', 1)), '') AS lang,
        CASE WHEN lang IS NOT NULL THEN '{RDF}langString' WHEN kind = 'literal' THEN coalesce(
            nullif(regexp_extract(element.attributes, 'datatype={_QUOTED_VALUE_PATTERN}', 1), ''),
                '{XSD}string') END AS dt
    FROM bindings WHERE element.tag <> ''),
cells AS (
    SELECT doc_id, row_no, var_no, variable, coalesce(kind, 'unbound') AS kind, o, dt, lang
    FROM results JOIN headers USING (doc_id) LEFT JOIN terms USING (doc_id, row_no, variable))"""


def variable(name: str, columns: str = "kind, o, dt, lang") -> str:
    """Build a LEFT JOIN that adds a variable's term to ``results``, aliased as its name."""
    return f"""LEFT JOIN (SELECT doc_id, row_no, {columns} FROM terms WHERE variable = '{name}')
        AS "{name}" USING (doc_id, row_no)"""


ABC_RESULTS = f"results {variable('a')} {variable('b')} {variable('c')}"

CALL_CTES = f"""
calls AS (
    SELECT call_id, op, coalesce(graphs, []) AS graphs,
        row_number() OVER (ORDER BY called_at, call_id) AS turn
    FROM update_calls),
listed AS (
    SELECT call_id, op, turn, generate_subscripts(graphs, 1) AS graph_no, unnest(graphs) AS graph
    FROM calls),
handed AS (
    SELECT call_id, calls.op, calls.turn, graph_no, pos, s, p, o, dt, lower(lang) AS lang,
        {graph_name("if(graphs = [], g, graph)")} AS g
    FROM calls JOIN (SELECT DISTINCT * FROM call_statements) USING (call_id)
        LEFT JOIN listed USING (call_id)
    WHERE calls.op IN ('add', 'remove')),
failed AS (
    SELECT call_id FROM handed WHERE NOT {IS_WELL_FORMED}
    UNION
    SELECT call_id FROM listed
    WHERE NOT {valid_resource("graph")}
        OR if(op = 'clear', starts_with(graph, '_:'), graph IS NULL)),
carried AS (FROM handed ANTI JOIN failed USING (call_id)),
clears AS (
    SELECT calls.turn, graphs = [] AS everything, graph
    FROM calls ANTI JOIN failed USING (call_id) LEFT JOIN listed USING (call_id)
    WHERE calls.op = 'clear')"""


def build_transaction_ctes(condition: str = "true") -> str:
    """Build the transaction CTEs over the log rows that match ``condition``."""
    return f"""
log AS (SELECT DISTINCT * FROM txn_log WHERE {condition}),
ends AS (
    SELECT txn, seq AS end_seq, op AS end_op, n_changes AS stated
    FROM log WHERE op IN ('commit', 'rollback')
    QUALIFY row_number() OVER (PARTITION BY txn ORDER BY seq) = 1),
changes AS (
    SELECT * FROM log LEFT JOIN ends USING (txn)
    WHERE op IN ('add', 'remove') AND s IS NOT NULL AND p IS NOT NULL AND o IS NOT NULL
        AND (end_seq IS NULL OR seq < end_seq)),
applied AS (SELECT *, end_seq AS commit_seq FROM changes WHERE end_op = 'commit'),
complete AS (SELECT * FROM applied QUALIFY count(*) OVER (PARTITION BY txn) = stated)"""


def select_latest_changes(changes: str) -> str:
    """Build a subquery for the latest committed change to each statement."""
    return f"""(FROM {changes}
    QUALIFY row_number() OVER (PARTITION BY {STATEMENT} ORDER BY commit_seq DESC, seq DESC) = 1)"""


def select_updated_store(changes: str) -> str:
    """Build a query for the contents of the store after applying committed changes."""
    return f"""
    (SELECT {STATEMENT} FROM quads EXCEPT SELECT {STATEMENT} FROM {changes})
    UNION SELECT {STATEMENT} FROM {select_latest_changes(changes)} WHERE op = 'add'"""


MATCHES_REQUEST = """(a IS NULL OR a = s) AND (b IS NULL OR b = p) AND (c IS NULL
    OR (c = o AND c_dt IS NOT DISTINCT FROM dt AND c_lang IS NOT DISTINCT FROM lang))"""
