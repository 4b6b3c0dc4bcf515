"""Batch jobs that process ``txn_log``, a log of interleaved transactions on the store."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadframes.operators import transactions, updates
from quadframes.plans.lineage import TempTableScope
from quadframes.sources.store import publish_update, read_store, update_store
from quadframes.sources.tables import Tables, read_table
from quadframes.sources.versions import publish, publish_table


def replay_transactions(
    spark: SparkSession, tables: Tables, output: str | None = None
) -> DataFrame:
    """Replay all committed transactions and publish the store, recording ``last_commit_seq``."""
    store = read_store(spark, tables)
    log = read_table(spark, tables, "txn_log")
    with publish(spark, output) as draft:
        (last_commit_seq,) = (
            transactions.get_committed_transactions(log)
            .agg(F.max("commit_seq"))
            .first()
        )
        draft.notes["last_commit_seq"] = last_commit_seq
        return update_store(draft, store, transactions.build_replay_update(log)).drop(
            "is_new"
        )


def apply_change_batch(
    spark: SparkSession, tables: Tables, output: str | None = None
) -> DataFrame:
    """Apply all logged changes in order, as if each were autocommitted, and publish the store."""
    store = read_store(spark, tables)
    changes = read_table(spark, tables, "txn_log").filter(transactions.is_change())
    return publish_update(output, store, updates.build_changes_update(changes)).drop(
        "is_new"
    )


def snapshot_as_of(
    spark: SparkSession, tables: Tables, *, moment: str = "2024-03-16T00:00:00Z"
) -> DataFrame:
    """Return a snapshot of the store as of an ISO 8601 timestamp (UTC if no offset is given)."""
    store = read_store(spark, tables)
    timestamp = datetime.fromisoformat(moment)
    as_of = timestamp.replace(tzinfo=timestamp.tzinfo or UTC)
    log = read_table(spark, tables, "txn_log")
    return transactions.replay_log(store.quads, log, as_of, store.is_set)


def compact_change_log(
    spark: SparkSession, tables: Tables, output: str | None = None
) -> DataFrame:
    """Publish the minimal ``patch`` that has the same effect on the store as the full log."""
    quads = read_table(spark, tables, "quads")
    log = read_table(spark, tables, "txn_log")
    with TempTableScope() as temp_tables:
        net_changes = temp_tables.save(transactions.get_net_changes(log))
        return publish_table(
            output, "patch", updates.filter_effective_changes(quads, net_changes)
        )


def statement_history(
    spark: SparkSession, tables: Tables, output: str | None = None
) -> DataFrame:
    """Publish the ``history`` table of each statement's validity intervals, as commit ranges."""
    quads = read_table(spark, tables, "quads")
    log = read_table(spark, tables, "txn_log")
    return publish_table(output, "history", transactions.history(quads, log))


def audit_transactions(spark: SparkSession, tables: Tables) -> DataFrame:
    """Report each transaction's outcome, any missing changes and entries logged after it ended."""
    return transactions.audit(read_table(spark, tables, "txn_log"))


def find_write_conflicts(spark: SparkSession, tables: Tables) -> DataFrame:
    """Find commits that overwrote changes committed by a concurrent transaction."""
    return transactions.write_conflicts(read_table(spark, tables, "txn_log"))
