"""DuckDB reference queries for the jobs in ``jobs.exports``."""

from quadframes.jobs import common_sql as sql


def _format_resource(column: str) -> str:
    return f"if(starts_with({column}, '_:'), {column}, '<' || {column} || '>')"


_ESCAPED = r"""replace(replace(replace(replace(replace(
    regexp_replace(o, '([\\"''])', '\\\1', 'g'),
    chr(9), '\t'), chr(10), '\n'), chr(13), '\r'), chr(8), '\b'), chr(12), '\f')"""
_LITERAL = (
    f"""'"' || {_ESCAPED} || '"' || if(lang IS NULL, '^^<' || dt || '>', '@' || lang)"""
)
_OBJECT = f"if(dt IS NULL, {_format_resource('o')}, {_LITERAL})"
_LINE = f"{_format_resource('s')} || ' <' || p || '> ' || {_OBJECT} || ' . '"
_COMMAND_OPEN = "if(op = 'add', 'INSERT', 'DELETE') || ' DATA \n{ \n'"
_STATEMENT_BLOCK = f"""if(g IS NULL, '', '    GRAPH <' || {sql.graph_name("g")} || '> {{ \n')
    || {_LINE} || '\n' || if(g IS NULL, '', '    }}\n')"""
_REMOVES_BLANK_NODE = (
    "op = 'remove' AND (starts_with(s, '_:') OR (dt IS NULL AND starts_with(o, '_:')))"
)

SELECT_TO_CSV = f"""
SELECT true AS is_header, 'a,b,c' AS line
UNION ALL
SELECT false, {sql.quote_csv_field("s")} || ',' || {sql.quote_csv_field("p")} || ',' || {sql.CSV_OBJECT}
FROM {sql.STATEMENTS} WHERE g IS NULL"""

EXPORT_STATEMENT_LINES = (
    f"SELECT g, {_LINE} AS line FROM {sql.STATEMENTS} WHERE {sql.IS_WELL_FORMED}"
)

EXPORT_NQUADS = f"""
SELECT concat_ws(' ', {_format_resource("s")}, '<' || p || '>', {_OBJECT}, {_format_resource("g")}, '.') AS line
FROM {sql.STATEMENTS} WHERE {sql.IS_WELL_FORMED}"""

EXPORT_REQUEST_QUERIES = f"""
WITH written AS (
    SELECT request_id, form, '<' || a || '>' AS x, '<' || b || '>' AS y, {_OBJECT} AS z,
        [iri FOR iri IN [a, b, if(dt IS NULL, o, NULL)] IF starts_with(iri, '_:')] = []
        AND [iri FOR iri IN [a, b, coalesce(dt, o)] IF NOT {sql.valid_iri("iri")}] = []
        AND (dt IS NULL OR lang IS NULL OR lang SIMILAR TO '[a-zA-Z]+(-[a-zA-Z0-9]+)*') AS safe
    FROM (SELECT *, c AS o, if(c IS NULL, NULL, c_dt) AS dt, c_lang AS lang FROM requests))
SELECT request_id, CASE WHEN safe THEN concat_ws(' ',
    if(form = 'ask', 'ASK', concat_ws(' ', 'SELECT', coalesce('(' || x || ' AS ?a)', '?a'),
        coalesce('(' || y || ' AS ?b)', '?b'), coalesce('(' || z || ' AS ?c)', '?c'), 'WHERE')),
    '{{', coalesce(x, '?a'), coalesce(y, '?b'), coalesce(z, '?c'), '}}') END AS query
FROM written WHERE form IN ('select', 'ask')"""

EXPORT_CLEAR_SCRIPTS = f"""
WITH {sql.CALL_CTES}
SELECT call_id, string_agg(
    CASE WHEN graph_no IS NULL THEN 'CLEAR ALL' WHEN graph IS NULL THEN 'CLEAR DEFAULT; '
        ELSE 'CLEAR GRAPH <' || graph || '>; ' END, '' ORDER BY graph_no) AS script
FROM calls ANTI JOIN failed USING (call_id) LEFT JOIN listed USING (call_id)
WHERE calls.op = 'clear' GROUP BY call_id"""

EXPORT_UPDATE_SCRIPTS = f"""
WITH {sql.CALL_CTES},
blocks AS (
    SELECT call_id, graph_no, '    GRAPH <' || {sql.graph_name("graph")} || '> {{ \n'
        || coalesce(string_agg({_LINE} || '\n', '' ORDER BY pos), '') || ' }} \n' AS block
    FROM listed LEFT JOIN carried USING (call_id, graph_no) GROUP BY call_id, graph_no, graph
    UNION ALL
    SELECT call_id, pos, {_STATEMENT_BLOCK} FROM carried WHERE graph_no IS NULL)
SELECT call_id, {_COMMAND_OPEN} || coalesce(string_agg(block, '' ORDER BY graph_no), '') || '}}' AS script
FROM calls ANTI JOIN failed USING (call_id) LEFT JOIN blocks USING (call_id)
WHERE op IN ('add', 'remove') AND call_id NOT IN (SELECT call_id FROM carried
    WHERE {_REMOVES_BLANK_NODE})
GROUP BY call_id, op"""

EXPORT_TRANSACTION_SCRIPTS = f"""
WITH {sql.build_transaction_ctes()}
SELECT txn, ends.end_seq AS commit_seq,
    coalesce(string_agg({_COMMAND_OPEN} || {_STATEMENT_BLOCK} || '}}; ', '' ORDER BY seq), '') AS script
FROM ends LEFT JOIN applied USING (txn)
WHERE ends.end_op = 'commit'
    AND txn NOT IN (SELECT txn FROM applied WHERE NOT {sql.IS_WELL_FORMED} OR ({_REMOVES_BLANK_NODE}))
GROUP BY txn, ends.end_seq"""
