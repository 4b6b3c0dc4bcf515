"""DuckDB SQL equivalents of the jobs in ``jobs.transactions``."""

from quadframes.jobs import common_sql as sql

_WRITES_CTE = f"""writes AS (
    SELECT {sql.STATEMENT}, txn, commit_seq, arg_max(op, seq) AS op FROM applied GROUP BY ALL)"""

REPLAY_TRANSACTIONS = (
    f"WITH {sql.build_transaction_ctes()} {sql.select_updated_store('applied')}"
)

APPLY_CHANGE_BATCH = f"""
WITH immediate AS (
    SELECT *, seq AS commit_seq FROM txn_log
    WHERE op IN ('add', 'remove') AND s IS NOT NULL AND p IS NOT NULL AND o IS NOT NULL)
{sql.select_updated_store("immediate")}"""

SNAPSHOT_AS_OF = f"""
WITH {sql.build_transaction_ctes("ts <= TIMESTAMPTZ '2024-03-16 00:00:00+00'")}
{sql.select_updated_store("applied")}"""

COMPACT_CHANGE_LOG = f"""
WITH {sql.build_transaction_ctes()}
SELECT {sql.STATEMENT}, op, txn, commit_seq FROM {sql.select_latest_changes("applied")} c
WHERE (op = 'remove') = EXISTS (FROM quads q WHERE {sql.same_statement("q", "c")})"""

STATEMENT_HISTORY = f"""
WITH {sql.build_transaction_ctes()}, {_WRITES_CTE},
states AS (
    SELECT {sql.STATEMENT}, commit_seq, op FROM writes
    UNION SELECT {sql.STATEMENT}, NULL, 'add' FROM quads),
flips AS (
    FROM states QUALIFY op <> lag(op, 1, 'remove')
        OVER (PARTITION BY {sql.STATEMENT} ORDER BY commit_seq NULLS FIRST))
SELECT {sql.STATEMENT}, commit_seq AS from_seq,
    lead(commit_seq) OVER (PARTITION BY {sql.STATEMENT} ORDER BY commit_seq NULLS FIRST) AS to_seq
FROM flips QUALIFY op = 'add'"""

AUDIT_TRANSACTIONS = f"""
WITH {sql.build_transaction_ctes()}
SELECT txn,
    CASE end_op WHEN 'commit' THEN 'committed' WHEN 'rollback' THEN 'rolled_back' ELSE 'open' END
        AS outcome,
    end_seq,
    (SELECT count(*) FROM changes c WHERE c.txn = t.txn AND op = 'add') AS adds,
    (SELECT count(*) FROM changes c WHERE c.txn = t.txn AND op = 'remove') AS removes,
    (SELECT count(*) FROM log WHERE log.txn = t.txn AND seq > e.end_seq) AS after_end,
    if(end_op = 'commit',
        stated IS NOT DISTINCT FROM (SELECT count(*) FROM changes c WHERE c.txn = t.txn),
        NULL) AS complete
FROM (SELECT DISTINCT txn FROM log) t LEFT JOIN ends e USING (txn)"""

FIND_WRITE_CONFLICTS = f"""
WITH {sql.build_transaction_ctes()}, {_WRITES_CTE},
starts AS (SELECT txn, min(seq) AS start_seq FROM applied GROUP BY txn)
SELECT w.txn, w.s, w.p, w.o, w.dt, w.lang, w.g, w.op,
    arg_max(r.txn, r.commit_seq) AS other_txn, arg_max(r.op, r.commit_seq) AS other_op
FROM writes w JOIN starts USING (txn) JOIN writes r
    ON {sql.same_statement("w", "r")} AND r.commit_seq > start_seq AND r.commit_seq < w.commit_seq
GROUP BY ALL"""
