"""DuckDB SQL equivalents of the jobs in ``jobs.lookups``."""

import string

from quadframes.jobs import common_sql as sql

_DEFAULT_GRAPH = f"(FROM {sql.STATEMENTS} WHERE g IS NULL)"

SELECT_BOUND = f"""
SELECT s AS a, p AS b, o AS c FROM {_DEFAULT_GRAPH}
WHERE o = 'urn:x:person:0' AND dt IS NULL AND lang IS NULL"""

ASK_BOUND = f"""
SELECT 'any' AS question, EXISTS (FROM {_DEFAULT_GRAPH}) AS answer
UNION ALL SELECT 'predicate', EXISTS (FROM {_DEFAULT_GRAPH} WHERE p = 'urn:x:p:likes')
UNION ALL SELECT 'literal', EXISTS (
    FROM {_DEFAULT_GRAPH} WHERE o = 'not existing' AND dt = '{sql.XSD}string' AND lang IS NULL)
UNION ALL SELECT 'statement', EXISTS (
    FROM {_DEFAULT_GRAPH}
    WHERE s = 'urn:x:catalog:main' AND p = '{sql.RDF}type' AND o = 'urn:x:c:Catalog'
        AND dt IS NULL)"""

SELECT_PER_REQUEST = f"""
SELECT request_id, s AS a, p AS b, o AS c, dt AS c_dt, lang AS c_lang
FROM (FROM requests JOIN {_DEFAULT_GRAPH} ON {sql.MATCHES_REQUEST} WHERE form = 'select')"""

ASK_PER_REQUEST = f"""
SELECT request_id, EXISTS (FROM {_DEFAULT_GRAPH} WHERE {sql.MATCHES_REQUEST}) AS answer
FROM requests WHERE form = 'ask'"""

MATCH_BY_GRAPH_SCOPE = f"""
WITH found AS (SELECT s, o, dt, lang, g FROM {sql.STATEMENTS} WHERE p = 'urn:x:p:label')
SELECT 'default' AS scope, * FROM found WHERE g IS NULL
UNION ALL SELECT 'fixed', * FROM found WHERE g = 'urn:x:g:core'
UNION ALL SELECT 'variable', * FROM found WHERE g IS NOT NULL"""

MATCH_REPEATED_VARIABLE = f"SELECT s AS x, p FROM {sql.LINKS} WHERE s = o"

_ASCII_TRANSLATE_ARGS = f"'{string.ascii_uppercase}', '{string.ascii_lowercase}'"

FILTER_BY_LANGUAGE_AND_TEXT = f"""
FROM {sql.TRIPLES}
WHERE p IN ('urn:x:p:label', 'urn:x:p:summary') AND dt IS NOT NULL
    AND regexp_matches(lang, '^[eE][nN]($|-)') AND contains(translate(o, {_ASCII_TRANSLATE_ARGS}), 'vel')"""

DISTINCT_TERMS = "SELECT DISTINCT p, o, dt, lang FROM quads"
