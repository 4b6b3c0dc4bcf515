"""Extract committed changes from a log of interleaved transactions and apply them to the store.

Each row holds ``(seq, txn, op)`` and a statement. ``seq`` orders the whole log, and rows with the
same ``seq`` are duplicates. A transaction ends at its first commit or rollback; its later rows are
ignored. Committed transactions are applied in commit order.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadframes.operators import updates
from quadframes.operators.statements import STATEMENT_COLUMNS, has_required_terms
from quadframes.plans.skew import add_preceding_max, prepare_for_skew_join

COMMIT_ORDER = ("commit_seq", "seq")


def is_change() -> Column:
    """Check whether a row adds or removes a complete statement."""
    return F.col("op").isin("add", "remove") & has_required_terms()


def is_transaction_end() -> Column:
    """Check whether a row is a commit or a rollback."""
    return F.col("op").isin("commit", "rollback")


def get_ended_transactions(log: DataFrame) -> DataFrame:
    """Return ``end_seq``, the ``committed`` flag and ``n_changes`` for each ended transaction."""
    return (
        log.filter(is_transaction_end())
        .groupBy("txn")
        .agg(
            F.min("seq").alias("end_seq"),
            F.min_by(F.col("op") == "commit", "seq").alias("committed"),
            F.min_by("n_changes", "seq").alias("n_changes"),
        )
    )


def get_committed_transactions(log: DataFrame) -> DataFrame:
    """Return the committed transactions with their ``commit_seq`` and declared ``n_changes``."""
    committed = get_ended_transactions(log).filter("committed")
    return committed.select("txn", F.col("end_seq").alias("commit_seq"), "n_changes")


def get_committed_changes(
    log: DataFrame, committed: DataFrame | None = None
) -> DataFrame:
    """Return the changes of the given committed transactions (all by default), keeping duplicates."""
    committed = get_committed_transactions(log) if committed is None else committed
    return (
        log.filter(is_change())
        .join(prepare_for_skew_join(committed.select("txn", "commit_seq")), "txn")
        .filter(F.col("seq") < F.col("commit_seq"))
        .select("seq", "txn", "commit_seq", "op", *STATEMENT_COLUMNS)
    )


def get_complete_commits(log_entries: DataFrame) -> DataFrame:
    """Return non-empty committed transactions whose change count matches the declared count.

    ``log_entries`` holds ``(seq, txn, op, n_changes)`` for change, commit and rollback rows.
    """
    changes = log_entries.filter(~is_transaction_end()).select("txn", "seq").distinct()
    committed_changes = changes.join(
        prepare_for_skew_join(get_committed_transactions(log_entries)), "txn"
    ).filter(F.col("seq") < F.col("commit_seq"))
    change_counts = committed_changes.groupBy("txn", "commit_seq", "n_changes").count()
    return change_counts.filter(F.col("count") == F.col("n_changes")).select(
        "txn", "commit_seq"
    )


def build_replay_update(log: DataFrame) -> updates.Update:
    """Build the update that applies the committed transactions to a store."""
    return updates.build_changes_update(get_committed_changes(log), COMMIT_ORDER)


def replay_log(
    quads: DataFrame,
    log: DataFrame,
    as_of: datetime | int | None = None,
    is_deduplicated: bool = False,
) -> DataFrame:
    """Return the store after replaying committed transactions, optionally up to a ``ts`` or ``seq``."""
    if as_of is not None:
        log = log.filter(F.col("ts" if isinstance(as_of, datetime) else "seq") <= as_of)
    return updates.apply_update(quads, build_replay_update(log), is_deduplicated).drop(
        "is_new"
    )


def get_net_changes(log: DataFrame) -> DataFrame:
    """Return the latest committed change for each statement, with its transaction."""
    latest_changes = updates.get_latest_changes(
        get_committed_changes(log), COMMIT_ORDER, keep=["txn"]
    )
    return latest_changes.select(*STATEMENT_COLUMNS, "op", "txn", "commit_seq")


def _get_write_sets(changes: DataFrame) -> DataFrame:
    """Return the final ``op`` per transaction and statement."""
    op = F.when(F.max_by(F.col("op") == "add", "seq"), "add").otherwise("remove")
    return changes.groupBy(*STATEMENT_COLUMNS, "txn", "commit_seq").agg(op.alias("op"))


def history(quads: DataFrame, log: DataFrame) -> DataFrame:
    """Return one row per statement and validity interval, from ``from_seq`` to ``to_seq``.

    Removals split a statement's history into segments (``era``). Each has at most one interval,
    from its first add to the removal that closes it. Stored statements fall into the first segment
    without sorting, so the window function only runs over the log.
    """
    removal_seq = F.when(F.col("op") == "remove", F.col("commit_seq"))
    writes = _get_write_sets(get_committed_changes(log)).drop("txn")
    segmented_writes = add_preceding_max(
        writes, STATEMENT_COLUMNS, "commit_seq", removal_seq, "era"
    )
    stored = quads.select(*STATEMENT_COLUMNS, F.lit("stored").alias("op"))
    segments = (
        segmented_writes.unionByName(stored, allowMissingColumns=True)
        .groupBy(*STATEMENT_COLUMNS, "era")
        .agg(
            F.bool_or(F.col("op") == "stored").alias("stored"),
            F.min(F.when(F.col("op") == "add", F.col("commit_seq"))).alias("added"),
            F.min(removal_seq).alias("to_seq"),
        )
    )
    return segments.filter(F.col("stored") | F.col("added").isNotNull()).select(
        *STATEMENT_COLUMNS,
        F.when(~F.col("stored"), F.col("added")).alias("from_seq"),
        "to_seq"
    )


def audit(log: DataFrame) -> DataFrame:
    """Report each transaction's outcome, change counts, rows logged after its end and completeness."""
    entries = log.select(
        "txn", "seq", F.when(is_change(), F.col("op")).alias("change")
    ).distinct()
    is_after_end = F.coalesce(F.col("seq") > F.col("end_seq"), F.lit(False))
    txn_counts = (
        entries.join(prepare_for_skew_join(get_ended_transactions(log)), "txn", "left")
        .groupBy("txn", "end_seq", "committed", "n_changes")
        .agg(
            F.count_if(~is_after_end & (F.col("change") == "add")).alias("adds"),
            F.count_if(~is_after_end & (F.col("change") == "remove")).alias("removes"),
            F.count_if(is_after_end).alias("after_end"),
        )
    )
    is_committed = F.col("committed")
    outcome = (
        F.when(is_committed, "committed")
        .when(~is_committed, "rolled_back")
        .otherwise("open")
    )
    is_complete = F.when(
        is_committed, F.col("n_changes").eqNullSafe(F.col("adds") + F.col("removes"))
    )
    return txn_counts.withColumns({"outcome": outcome, "complete": is_complete}).select(
        "txn", "outcome", "end_seq", "adds", "removes", "after_end", "complete"
    )


def write_conflicts(log: DataFrame) -> DataFrame:
    """Return writes that overwrote a change committed by a concurrent transaction.

    Only the immediately preceding write can be the latest conflict, so no self-join is needed.
    """
    changes = get_committed_changes(log)
    write_metadata = F.struct("commit_seq", "txn", "op")
    writes = add_preceding_max(
        _get_write_sets(changes),
        STATEMENT_COLUMNS,
        "commit_seq",
        write_metadata,
        "other",
    )
    txn_starts = changes.groupBy("txn").agg(F.min("seq").alias("start_seq"))
    conflicts = writes.join(prepare_for_skew_join(txn_starts), "txn").filter(
        F.col("other.commit_seq") > F.col("start_seq")
    )
    other_cols = [
        F.col("other.txn").alias("other_txn"),
        F.col("other.op").alias("other_op"),
    ]
    return conflicts.select("txn", *STATEMENT_COLUMNS, "op", *other_cols)
