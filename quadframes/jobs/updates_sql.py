"""DuckDB SQL equivalents of the jobs in ``jobs.updates``."""

from quadframes.jobs import common_sql as sql


def _build_add_query(condition: str) -> str:
    added_sql = f"SELECT {sql.STATEMENT} FROM carried WHERE op = 'add' AND {condition}"
    return (
        f"WITH {sql.CALL_CTES} {sql.with_is_new(f'FROM quads UNION ALL {added_sql}')}"
    )


ADD_STATEMENTS = _build_add_query("graph_no IS NULL")

ADD_TO_GRAPHS = _build_add_query("graph_no IS NOT NULL")

REMOVE_STATEMENTS = f"""
WITH {sql.CALL_CTES}
SELECT {sql.STATEMENT} FROM quads EXCEPT SELECT {sql.STATEMENT} FROM carried WHERE op = 'remove'"""

CLEAR_GRAPHS = f"""
WITH {sql.CALL_CTES}
FROM {sql.STATEMENTS} WHERE NOT EXISTS (FROM clears WHERE everything OR graph IS NOT DISTINCT
    FROM g)"""

APPLY_UPDATE_CALLS = f"""
WITH {sql.CALL_CTES},
steps AS (
    SELECT {sql.STATEMENT}, 'add' AS op, 0 AS turn FROM quads
    UNION ALL SELECT {sql.STATEMENT}, op, turn FROM carried),
latest AS (SELECT {sql.STATEMENT}, arg_max(op, turn) AS op, max(turn) AS turn FROM steps
    GROUP BY ALL)
SELECT {sql.STATEMENT} FROM latest
WHERE op = 'add' AND NOT EXISTS (
    FROM clears WHERE clears.turn > latest.turn AND (everything OR graph IS NOT DISTINCT FROM g))"""

REPLACE_GRAPHS = sql.with_is_new(
    "FROM quads ANTI JOIN graph_dumps USING (g) UNION FROM graph_dumps"
)

DIFF_GRAPH_DUMPS = """
SELECT *, 'add' AS op FROM (FROM graph_dumps EXCEPT FROM quads)
UNION ALL
SELECT *, 'remove' FROM (FROM quads SEMI JOIN graph_dumps USING (g) EXCEPT FROM graph_dumps)"""

INSERT_WHERE = sql.with_is_new(f"""
FROM quads
UNION ALL
SELECT "work", 'urn:x:p:made_at', org, NULL, NULL, 'urn:x:g:derived'
FROM {sql.select_links("creator", "work", "person")}
    JOIN {sql.select_links("employer", "person", "org")} USING (person)""")

DELETE_WHERE = f"""
WITH inactive AS (
    SELECT s FROM {sql.select_triples("active")} WHERE dt = '{sql.XSD}boolean' AND o IN ('false', '0'))
FROM {sql.STATEMENTS}
WHERE s NOT IN (FROM inactive) AND (dt IS NOT NULL OR o NOT IN (FROM inactive))"""
