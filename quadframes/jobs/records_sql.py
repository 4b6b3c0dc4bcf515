"""DuckDB SQL equivalents of the jobs in ``jobs.records``."""

from quadframes.jobs import common_sql as sql

_LATEST_RECORDS_CTE = """latest AS (
    SELECT *, 'urn:x:person:' || entity_id AS s FROM entity_records
    QUALIFY row_number() OVER (PARTITION BY entity_id ORDER BY updated_at DESC,
        record_id DESC) = 1)"""

_UTC_TIMESTAMP_FORMAT = "'%Y-%m-%dT%H:%M:%S.%fZ'"

RECORDS_TO_STATEMENTS = f"""
WITH {_LATEST_RECORDS_CTE}
SELECT s, 'urn:x:p:' || field AS p, o, '{sql.XSD}' || datatype AS dt, number
FROM latest, (VALUES
    ('name', name, 'string', NULL::DOUBLE),
    ('employer', 'urn:x:org:' || employer, NULL, NULL),
    ('grade', grade::VARCHAR, 'byte', NULL),
    ('room', room::VARCHAR, 'short', NULL),
    ('age', age::VARCHAR, 'int', NULL),
    ('visits', visits::VARCHAR, 'long', NULL),
    ('rating', NULL, 'float', rating::DOUBLE),
    ('score', NULL, 'double', score),
    ('balance', balance::VARCHAR, 'decimal', NULL),
    ('joined', strftime(joined AT TIME ZONE 'UTC', {_UTC_TIMESTAMP_FORMAT}), 'dateTime', NULL),
    ('active', active::VARCHAR, 'boolean', NULL)) AS cell(field, o, datatype, number)
WHERE o IS NOT NULL OR number IS NOT NULL"""


def _table(table_name: str, key_column: str, *fields: str) -> str:
    return f"""
SELECT 'urn:x:{table_name}:' || {key_column} AS s, 'urn:x:p:' || field AS p, o, '{sql.XSD}' || datatype AS dt,
    'urn:x:g:{table_name}' AS g
FROM {table_name}, (VALUES {", ".join(fields)}) AS cell(field, o, datatype)
WHERE o IS NOT NULL"""


def _text_field(column: str) -> str:
    return f"('{column}', {column}, 'string')"


def _foreign_key_field(column: str, referenced_table: str) -> str:
    return f"('{column}', 'urn:x:{referenced_table}:' || {column}, NULL)"


def _money_field(column: str) -> str:
    return f"('{column}', TRY_CAST({column}::VARCHAR AS DECIMAL(18, 2))::VARCHAR, 'decimal')"


TABLES_TO_GRAPH = " UNION ALL ".join(
    [
        _table("region", "r_regionkey", _text_field("r_name")),
        _table(
            "nation",
            "n_nationkey",
            _text_field("n_name"),
            _foreign_key_field("n_regionkey", "region"),
        ),
        _table(
            "customer",
            "c_custkey",
            _text_field("c_name"),
            _foreign_key_field("c_nationkey", "nation"),
            _money_field("c_acctbal"),
            _text_field("c_mktsegment"),
        ),
        _table(
            "orders",
            "o_orderkey",
            _foreign_key_field("o_custkey", "customer"),
            _text_field("o_orderstatus"),
            _money_field("o_totalprice"),
            f"('o_orderdate', strftime(o_orderdate, {_UTC_TIMESTAMP_FORMAT}), 'dateTime')",
            _text_field("o_orderpriority"),
        ),
    ]
)

UPSERT_RECORDS = f"""
WITH {_LATEST_RECORDS_CTE},
cells AS (
    SELECT s, 'urn:x:p:' || field AS p, o, '{sql.XSD}' || datatype AS dt
    FROM latest, (VALUES
        ('name', name, 'string'),
        ('employer', 'urn:x:org:' || employer, NULL),
        ('age', age::VARCHAR, 'int'),
        ('active', active::VARCHAR, 'boolean')) AS cell(field, o, datatype))
SELECT {sql.STATEMENT} FROM quads q
WHERE g IS NOT NULL OR NOT EXISTS (FROM cells c WHERE c.s = q.s AND c.p = q.p)
UNION SELECT s, p, o, dt, NULL, NULL FROM cells WHERE o IS NOT NULL"""

MINT_IRIS = f"""
SELECT DISTINCT record_id, 'urn:x:handle:' || url_encode(handle) AS handle_iri,
    if({sql.valid_iri("homepage")}, homepage, NULL) AS homepage_iri,
    {sql.valid_iri("homepage")} AS homepage_valid
FROM entity_records"""

STATEMENTS_TO_TABLE = f"""
SELECT s AS person,
    min(o) FILTER (p = 'urn:x:p:name' AND dt IS NOT NULL) AS name,
    max(TRY_CAST(o AS INTEGER)) FILTER (p = 'urn:x:p:age' AND {sql.IS_INTEGER}) AS age,
    min({sql.INSTANT}) FILTER (p = 'urn:x:p:joined') AS joined,
    bool_or({sql.BOOLEAN}) FILTER (p = 'urn:x:p:active') AS active,
    coalesce(list(DISTINCT o ORDER BY o) FILTER (p = 'urn:x:p:email'
        AND dt IS NOT NULL), []) AS email,
    coalesce(list(DISTINCT o ORDER BY o) FILTER (p = 'urn:x:p:employer'
        AND dt IS NULL), []) AS employer
FROM {sql.TRIPLES}
GROUP BY s
HAVING bool_or(p = '{sql.RDF}type' AND dt IS NULL
    AND o IN ('urn:x:c:Engineer', 'urn:x:c:Student', 'urn:x:c:Researcher', 'urn:x:c:Artist'))"""

PREFERRED_LABELS = rf"""
SELECT s, o AS label, lang FROM {sql.select_triples("label")}
WHERE dt IS NOT NULL AND regexp_matches(o, '[^ \t\r\n]')
QUALIFY row_number() OVER (PARTITION BY s ORDER BY CASE
    WHEN lang = 'de' THEN 1 WHEN lang LIKE 'de-%' THEN 2 WHEN lang = 'en' THEN 3
    WHEN lang LIKE 'en-%' THEN 4 WHEN lang IS NULL THEN 5 ELSE 6 END, lang, o) = 1"""
