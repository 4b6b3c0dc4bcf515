"""DuckDB SQL equivalents of the jobs in ``jobs.replies``."""

from quadframes.jobs import common_sql as sql

TRIAGE_REPLIES = rf"""
WITH {sql.RESPONSE_CTES}
SELECT doc_id, status, outcome, CASE
    WHEN outcome <> 'http_error' THEN NULL
    WHEN regexp_matches(body, '[^ \t\r\n]') THEN body
    ELSE 'Server returned status ' || coalesce(status::VARCHAR, 'null') END AS message
FROM judged"""

INGEST_SELECT_REPLIES = f"""
WITH {sql.RESPONSE_CTES}
SELECT doc_id, row_no, var_no, variable, kind, o AS value, dt, lang FROM cells"""

INGEST_ASK_REPLIES = rf"""
WITH {sql.RESPONSE_CTES}
SELECT doc_id, query_id,
    if(outcome = 'usable', regexp_matches(body, '<boolean>\s*(?i:true)\s*</boolean>'), NULL)
        AS answer,
    outcome <> 'usable' AS failed
FROM judged WHERE form = 'ask'"""

LOAD_RESULT_FILES = f"""
WITH {sql.RESPONSE_CTES}
SELECT doc_id, a.o AS a, b.o AS b, c.o AS c, c.dt AS c_dt, c.lang AS c_lang
FROM {sql.ABC_RESULTS}"""

REPLIES_TO_CSV = f"""
WITH {sql.RESPONSE_CTES},
lines AS (
    SELECT doc_id, -1 AS row_no, array_to_string(header, ',') AS line FROM selects
    UNION ALL
    SELECT doc_id, row_no, string_agg({sql.CSV_OBJECT}, ',' ORDER BY var_no)
    FROM results LEFT JOIN cells USING (doc_id, row_no) GROUP BY ALL)
SELECT doc_id, string_agg(concat(line, chr(13), chr(10)), '' ORDER BY row_no) AS csv
FROM lines GROUP BY doc_id"""

REPLIES_TO_HANDLER = f"""
WITH {sql.RESPONSE_CTES},
lines AS (
    SELECT doc_id, -1 AS row_no, array_to_string(header, ',') AS line FROM selects
    UNION ALL
    SELECT doc_id, row_no, string_agg(coalesce(o, ''), chr(9) ORDER BY var_no)
    FROM results LEFT JOIN cells USING (doc_id, row_no) GROUP BY ALL)
SELECT doc_id, 1 AS starts, count(*)::INTEGER - 1 AS results, 1 AS ends,
    sha256(string_agg(concat(line, chr(10)), '' ORDER BY row_no)) AS digest
FROM lines GROUP BY doc_id"""

_PRICE = (
    f"if({sql.IS_INTEGER} OR {sql.IS_DECIMAL}, TRY_CAST(o AS DECIMAL(18, 2)), NULL)"
)
_COPIES = f"if({sql.IS_INTEGER}, TRY_CAST(o AS BIGINT), NULL)"

REPLIES_TO_TYPED_TABLE = f"""
WITH {sql.RESPONSE_CTES}
SELECT doc_id, row_no, if("work".kind = 'iri', "work".o, NULL) AS work,
    if("label".kind = 'literal', "label".o, NULL) AS label, "label".lang AS label_lang,
    price.v AS price, rating.v AS rating, copies.v AS copies, published.v AS published,
    available.v AS available
FROM results
    {sql.variable("work")}
    {sql.variable("label")}
    {sql.variable("price", f"{_PRICE} AS v")}
    {sql.variable("rating", f"{sql.NUMBER} AS v")}
    {sql.variable("copies", f"{_COPIES} AS v")}
    {sql.variable("published", f"{sql.INSTANT} AS v")}
    {sql.variable("available", f"{sql.BOOLEAN} AS v")}
WHERE doc_id IN (SELECT doc_id FROM headers WHERE variable = 'work')"""

HARVEST_REPLIES_INTO_STORE = f"""
WITH {sql.RESPONSE_CTES},
harvest AS (
    SELECT if(a.kind = 'bnode', '_:d' || doc_id || '_' || a.o[3:], a.o) AS s, b.o AS p,
        if(c.kind = 'bnode', '_:d' || doc_id || '_'
            || c.o[3:], c.o) AS o, c.dt, c.lang, endpoint AS g
    FROM {sql.ABC_RESULTS} JOIN selects USING (doc_id)
    WHERE list_has_all(header, ['a', 'b', 'c']) AND a.kind <> 'literal' AND b.kind = 'iri')
{sql.with_is_new(f"FROM quads UNION ALL FROM harvest WHERE {sql.IS_WELL_FORMED}")}"""

RECONCILE_ENDPOINT_VALUES = f"""
WITH {sql.RESPONSE_CTES},
claimed AS (
    SELECT a.o AS s, b.o AS p, c.o, c.dt, c.lang, count(DISTINCT endpoint) AS votes,
        max(received_at) AS latest
    FROM {sql.ABC_RESULTS} JOIN selects USING (doc_id)
    WHERE a.kind = 'iri' AND b.kind = 'iri' AND c.kind <> 'bnode' AND b.o IN (
        SELECT s FROM ontology WHERE p = '{sql.RDF}type' AND o = '{sql.OWL}FunctionalProperty')
    GROUP BY ALL)
SELECT {sql.TRIPLE}, votes, count(*) OVER (PARTITION BY s, p) AS candidates, CASE
    WHEN EXISTS (FROM quads q WHERE q.s = w.s AND q.p = w.p AND q.o = w.o
        AND q.dt IS NOT DISTINCT FROM w.dt AND q.lang IS NOT DISTINCT FROM w.lang) THEN 'confirmed'
    WHEN EXISTS (FROM quads q WHERE q.s = w.s AND q.p = w.p) THEN 'conflict'
    ELSE 'new' END AS verdict
FROM claimed w
QUALIFY 1 = row_number() OVER (
    PARTITION BY s, p ORDER BY votes DESC, latest DESC, o, dt NULLS FIRST, lang NULLS FIRST)"""

LIST_REPLY_VARIABLES = f"""
WITH {sql.RESPONSE_CTES}
SELECT doc_id, var_no, variable, len(elements)::INTEGER AS results, count(kind)::INTEGER AS bound
FROM selects JOIN headers USING (doc_id) LEFT JOIN terms USING (doc_id, variable)
GROUP BY ALL"""

JOIN_REPLIES_WITH_STORE = f"""
WITH {sql.RESPONSE_CTES}
SELECT doc_id, row_no, org, person.o AS person, "name".o AS name
FROM results {sql.variable("person")} {sql.variable("name")}
    LEFT JOIN {sql.select_links("employer", "employee", "org")}
        ON employee = if(person.kind = 'iri', person.o, NULL)
WHERE doc_id IN (SELECT doc_id FROM headers WHERE variable = 'person')"""

COMPARE_MIRROR_REPLIES = f"""
WITH {sql.RESPONSE_CTES},
latest AS (
    FROM selects
    QUALIFY row_number() OVER (
        PARTITION BY query_id, endpoint ORDER BY received_at DESC, doc_id DESC) = 1),
solutions AS (
    SELECT doc_id, row_no,
        list([variable, kind, if(kind = 'bnode', '', o), dt, lang] ORDER BY variable) AS solution
    FROM results LEFT JOIN terms USING (doc_id, row_no) GROUP BY ALL),
contents AS (
    SELECT doc_id, list(solution ORDER BY row_no) AS ordered, list(solution ORDER BY solution)
        AS bag
    FROM solutions GROUP BY doc_id)
SELECT query_id, count(*)::INTEGER AS endpoints, min(len(elements))::INTEGER AS fewest,
    max(len(elements))::INTEGER AS most,
    CASE WHEN count(DISTINCT (header, ordered)) = 1 THEN 'identical'
        WHEN count(DISTINCT (header, bag)) = 1 THEN 'reordered' ELSE 'different' END AS verdict
FROM latest LEFT JOIN contents USING (doc_id)
GROUP BY query_id HAVING count(*) > 1"""

FIND_UNANSWERED_QUERIES = f"""
WITH {sql.RESPONSE_CTES}
SELECT query_id, endpoint, (count(*) OVER pair)::INTEGER AS attempts, doc_id AS last_doc_id,
    received_at AS last_at, status AS last_status,
    bool_or(outcome = 'usable') OVER (PARTITION BY query_id) AS answered_elsewhere
FROM judged
WINDOW pair AS (PARTITION BY query_id, endpoint)
QUALIFY NOT bool_or(outcome = 'usable') OVER pair
    AND row_number() OVER (pair ORDER BY received_at DESC, doc_id DESC) = 1"""
