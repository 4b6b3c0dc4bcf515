"""DuckDB SQL equivalents of the final tables produced by ``jobs.streams``."""

from quadframes.jobs import common_sql as sql
from quadframes.jobs.replies_sql import LOAD_RESULT_FILES

STREAM_RESULT_FILES = LOAD_RESULT_FILES

STREAM_BOUND_CSV = f"""
WITH {sql.RESPONSE_CTES}
SELECT doc_id, row_no, concat(a.cell, ',', b.o, ',', c.cell) AS line
FROM results
    {sql.variable("a", f"{sql.CSV_OBJECT} AS cell")}
    {sql.variable("b")}
    {sql.variable("c", f"{sql.CSV_OBJECT} AS cell")}
WHERE b.kind = 'iri' AND b.o = 'urn:x:p:price'"""

STREAM_NEW_TRIPLES = f"""
WITH {sql.RESPONSE_CTES}
SELECT a.o AS s, b.o AS p, c.o, c.dt, c.lang, min(received_at) AS first_seen,
    max(received_at) AS last_seen, count(DISTINCT doc_id) AS replies
FROM {sql.ABC_RESULTS} JOIN selects USING (doc_id)
WHERE a.kind = 'iri' AND b.kind = 'iri' AND c.kind <> 'bnode'
GROUP BY ALL"""

STREAM_REPLY_ERRORS = """
SELECT endpoint, to_timestamp(floor(epoch(received_at) / 3600) * 3600) AS hour_start,
    count(*) AS replies, count(*) FILTER (status IS DISTINCT FROM 200) AS failures,
    avg(elapsed_ms) AS mean_ms, max(elapsed_ms) AS max_ms
FROM (SELECT DISTINCT * FROM responses) GROUP BY ALL"""

STREAM_COMMITS = f"""
WITH {sql.build_transaction_ctes()}
SELECT seq, txn, commit_seq, op, {sql.STATEMENT} FROM complete"""

STREAM_COMMITS_TO_STORE = (
    f"WITH {sql.build_transaction_ctes()} {sql.select_updated_store('complete')}"
)

STREAM_MAINTAINED_VIEW = f"""
WITH final_links AS (SELECT DISTINCT s, p, o FROM ({STREAM_COMMITS_TO_STORE}) WHERE dt IS NULL)
SELECT job.o AS org, count(DISTINCT made.s) AS works, count(DISTINCT job.s) AS people
FROM final_links made JOIN final_links job ON made.o = job.s
WHERE made.p = 'urn:x:p:creator' AND job.p = 'urn:x:p:employer' GROUP BY ALL"""

STREAM_OPEN_TRANSACTIONS = f"""
WITH {sql.build_transaction_ctes()}
SELECT txn, min(ts) AS first_ts, max(ts) AS last_ts,
    count(*) FILTER (seq IN (SELECT seq FROM changes)) AS changes
FROM log ANTI JOIN ends USING (txn)
GROUP BY txn HAVING max(ts) + INTERVAL 1 HOUR < (SELECT max(ts) FROM log)"""

STREAM_STANDING_REQUESTS = f"""
WITH {sql.build_transaction_ctes()}
SELECT request_id, seq, op, commit_seq
FROM requests JOIN complete ON {sql.MATCHES_REQUEST} WHERE form = 'select' AND g IS NULL"""
