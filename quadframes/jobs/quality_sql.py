"""DuckDB SQL equivalents of the jobs in ``jobs.quality``."""

from quadframes.jobs import common_sql as sql

_TYPES = f"(SELECT s AS member, o AS class FROM {sql.LINKS} WHERE p = '{sql.RDF}type')"

DECODE_LITERALS = f"""
SELECT {sql.TRIPLE},
    TRY_CAST(whole AS TINYINT) AS as_byte, TRY_CAST(whole AS SMALLINT) AS as_short,
    TRY_CAST(whole AS INTEGER) AS as_int, TRY_CAST(whole AS BIGINT) AS as_long,
    TRY_CAST(whole AS DECIMAL(38, 0)) AS as_integer,
    TRY_CAST(if({sql.IS_DECIMAL}, o, whole) AS DECIMAL(38, 6)) AS as_decimal,
    TRY_CAST(numeral AS FLOAT) AS as_float, TRY_CAST(numeral AS DOUBLE) AS as_double,
    {sql.INSTANT} AS as_time, {sql.BOOLEAN} AS as_boolean
FROM (
    SELECT *, if({sql.IS_INTEGER}, o, NULL) AS whole, if({sql.IS_NUMERIC}, o, NULL) AS numeral
    FROM {sql.TRIPLES} WHERE dt IS NOT NULL)"""

CANONICALIZE_NUMBERS = f"SELECT *, {sql.CANONICAL} AS canonical FROM {sql.STATEMENTS}"

SKOLEMIZE_GRAPHS = f"""
SELECT DISTINCT call_id, pos, {sql.TRIPLE}, {sql.graph_name("c.g")} AS g,
    coalesce(starts_with(c.g, '_:'), false) AS was_blank
FROM call_statements c"""

_CHECKED_TYPES_PATTERN = (
    "integer|long|int|short|byte|unsigned(Long|Int|Short|Byte)|decimal|float|double"
    "|boolean|dateTime|(positive|negative|nonPositive|nonNegative)Integer"
)

VALIDATE_STATEMENTS = f"""
SELECT *, 'invalid_iri' AS fault FROM {sql.STATEMENTS} WHERE NOT {sql.IS_WELL_FORMED}
UNION ALL
SELECT *, 'ill_typed' FROM {sql.STATEMENTS}
WHERE regexp_full_match(dt, '{sql.XSD}({_CHECKED_TYPES_PATTERN})')
    AND NOT {sql.IS_NUMERIC} AND {sql.INSTANT} IS NULL AND {sql.BOOLEAN} IS NULL"""

PROFILE_PREDICATES = f"""
SELECT p, count(*) AS statements, count(DISTINCT (s, o, dt, lang)) AS triples,
    count(DISTINCT s) AS subjects, count(DISTINCT (o, dt, lang)) AS objects,
    count(DISTINCT [g]) AS graphs,
    count(DISTINCT (s, o, lang)) FILTER (dt IS NULL AND NOT starts_with(o, '_:')) AS iris,
    count(DISTINCT (s, o, lang)) FILTER (dt IS NULL AND starts_with(o, '_:')) AS blanks,
    count(DISTINCT (s, o, dt, lang)) FILTER (dt IS NOT NULL) AS literals
FROM {sql.STATEMENTS} GROUP BY p"""

SUMMARIZE_CLASS_LINKS = f"""
SELECT a.class AS s_class, p, b.class AS o_class, count(*) AS links, count(DISTINCT s) AS subjects
FROM {sql.LINKS} LEFT JOIN {_TYPES} a ON a.member = s LEFT JOIN {_TYPES} b ON b.member = o
WHERE p <> '{sql.RDF}type' GROUP BY ALL"""

FIND_DANGLING_LINKS = f"""
SELECT o AS target, count(*) AS links, count(DISTINCT p) AS predicates, min(s) AS first_source
FROM {sql.LINKS}
WHERE p <> '{sql.RDF}type' AND o <> '{sql.RDF}nil' AND o NOT IN (SELECT s FROM quads)
GROUP BY o"""

CHECK_ONTOLOGY_RULES = f"""
WITH RECURSIVE memberships AS (
    FROM {_TYPES}
    UNION SELECT member, o FROM memberships JOIN ontology ON s = class
        AND p = '{sql.RDFS}subClassOf')
SELECT s, p, 'many_values' AS rule, count(*) AS terms FROM {sql.TRIPLES}
WHERE p IN (SELECT s FROM ontology WHERE p = '{sql.RDF}type' AND o = '{sql.OWL}FunctionalProperty')
GROUP BY s, p HAVING count(*) > 1
UNION ALL
SELECT l.s, l.p, 'wrong_class', count(DISTINCT l.o)
FROM {sql.LINKS} l JOIN ontology r ON r.s = l.p AND r.p = '{sql.RDFS}range'
WHERE l.o IN (SELECT member FROM memberships)
    AND NOT EXISTS (FROM memberships WHERE member = l.o AND class = r.o)
GROUP BY l.s, l.p"""
