"""Emit complete transactions from a streaming log with duplicate, late or out-of-order rows.

Transaction status is computed with the regular batch operators from a narrow ``ledger`` table of
``(seq, txn, op, n_changes)``, so processing stays distributed for transactions of any size. The
state store tracks which batches contained each transaction, and ledger reads are pruned to those
batches. Statements are buffered in ``held`` until they are released to ``changes``, and are reread
only when a transaction's status changes.

A late-arriving earlier rollback or extra change can invalidate a transaction that appeared
complete. The retraction is recorded in ``withdrawn``, which hides its released rows from readers.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quadframes.functions.terms import object_term
from quadframes.operators.requests import bind_each
from quadframes.operators.statements import STATEMENT_COLUMNS
from quadframes.operators.transactions import (
    get_complete_commits,
    is_change,
    is_transaction_end,
)
from quadframes.plans.lineage import TempTableScope
from quadframes.plans.pruning import split_by_keys
from quadframes.sources.versions import DraftVersion, Version
from quadframes.streaming.batches import publish_batches

# Maximum number of batches listed in an IN filter. Older batches are covered by a range predicate.
MOST_NAMED_BATCHES = 1_000


class ReleaseResult(NamedTuple):
    """The changes released and retracted by one micro-batch."""

    changes: DataFrame
    taken_back: DataFrame


def _with_arrival_index(log: DataFrame) -> DataFrame:
    """Add an index row listing all ``arrivals`` for each transaction in the batch with a commit."""
    batch_time = F.unix_micros(F.current_timestamp()).alias("arrived")
    filtered_log = log.filter(is_change() | is_transaction_end())
    events = filtered_log.select(
        "seq", "txn", "op", *STATEMENT_COLUMNS, "n_changes", batch_time
    )
    index = events.groupBy("txn").agg(
        F.collect_set("arrived").alias("arrivals"),
        F.bool_or(F.col("op") == "commit").alias("has_commit"),
    )
    return events.unionByName(
        index.filter("has_commit").drop("has_commit"), allowMissingColumns=True
    )


def _read_transaction_rows(table: DataFrame, index: DataFrame) -> DataFrame:
    """Read the rows of the indexed transactions, pruning the scan to their arrival batches."""
    arrivals = index.select(F.explode("arrivals").alias("time")).distinct()
    batch_times = [
        time for (time,) in arrivals.orderBy(F.desc("time")).take(MOST_NAMED_BATCHES)
    ]
    if not batch_times:
        return table.limit(0)
    batch_filter = F.col("arrived").isin(batch_times)
    if len(batch_times) == MOST_NAMED_BATCHES:
        batch_filter |= F.col("arrived") < batch_times[-1]
    return split_by_keys(table.filter(batch_filter), index, ["txn"])[0]


def _get_commit_transitions(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return commits that became complete (``turn`` = 1) or were invalidated (``turn`` = -1)."""
    current_commits = get_complete_commits(after).withColumn("turn", F.lit(1))
    previous_commits = get_complete_commits(before).withColumn("turn", F.lit(-1))
    deltas = (
        current_commits.union(previous_commits)
        .groupBy("txn", "commit_seq")
        .agg(F.sum("turn").alias("turn"))
    )
    return deltas.filter(F.col("turn") != 0)


def _drop_released_changes(
    buffered_changes: DataFrame, draft: DraftVersion
) -> DataFrame:
    """Deduplicate buffered changes and drop released ones. A retraction buffers them again."""
    is_recent = F.col("arrived") >= buffered_changes.agg(F.min("arrived")).scalar()
    released_seqs = _exclude_retracted(draft).filter(is_recent).select("seq")
    return buffered_changes.join(released_seqs, "seq", "anti").dropDuplicates(["seq"])


def _batch_id_column(draft: DraftVersion) -> Column:
    return F.lit(draft.notes["batch"]).cast("bigint").alias("batch")


def _resolve_transactions(
    batch_df: DataFrame, draft: DraftVersion, temp_tables: TempTableScope
) -> ReleaseResult:
    """Append a batch to the ledger and release or retract transactions whose status changed."""
    index = batch_df.filter(F.col("arrivals").isNotNull()).select("txn", "arrivals")
    new_events = batch_df.filter(F.col("arrivals").isNull()).drop("arrivals")
    has_ledger = "ledger" in draft.tables
    prior_events = new_events.drop(*STATEMENT_COLUMNS).limit(0)
    retracted_changes = new_events.limit(0)
    if has_ledger:
        prior_events = temp_tables.save(
            _read_transaction_rows(draft.read("ledger"), index)
        )
        new_events = new_events.join(prior_events, "seq", "anti")
    transitions = temp_tables.save(
        _get_commit_transitions(
            prior_events,
            prior_events.union(
                draft.append("ledger", new_events.drop(*STATEMENT_COLUMNS))
            ),
        )
    )
    completed = transitions.filter(F.col("turn") > 0)
    invalidated = transitions.filter(F.col("turn") < 0)
    pending_changes = new_events.filter(is_change()).drop("n_changes")
    buffered_changes = pending_changes.limit(0)
    if has_ledger:
        retracted_changes = temp_tables.save(
            _read_transaction_rows(
                _exclude_retracted(draft), index.join(invalidated, "txn", "semi")
            )
        )
        pending_changes = pending_changes.unionByName(
            retracted_changes.drop("commit_seq")
        )
        buffered_changes = _read_transaction_rows(
            draft.read("held"), index.join(completed, "txn", "semi")
        )
    commits = completed.select("txn", "commit_seq")
    precedes_commit = F.col("seq") < F.col("commit_seq")
    committed_changes = (
        pending_changes.unionByName(buffered_changes)
        .join(commits, "txn")
        .filter(precedes_commit)
    )
    per_change = committed_changes.groupBy(
        "seq", "txn", "commit_seq", "op", *STATEMENT_COLUMNS
    )
    released_changes = per_change.agg(
        F.min("arrived").alias("arrived"), _batch_id_column(draft)
    )
    release = ReleaseResult(
        draft.append("changes", released_changes), retracted_changes
    )
    draft.append("withdrawn", invalidated.select("txn", _batch_id_column(draft)))
    unreleased_changes = (
        pending_changes.join(commits, "txn", "left")
        .filter(~precedes_commit.eqNullSafe(True))
        .select(*pending_changes.columns)
    )
    draft.append(
        "held", unreleased_changes, lambda df: _drop_released_changes(df, draft)
    )
    return release


def stream_commits(
    log: DataFrame,
    output: str,
    every: str | None = None,
    on_release: Callable[[ReleaseResult, DraftVersion], object] | None = None,
) -> StreamingQuery:
    """Append each transaction's changes to ``changes`` as soon as the transaction is complete.

    Any output written by ``on_release`` is published in the same version.
    """

    def on_batch(batch_df: DataFrame, draft: DraftVersion) -> None:
        with TempTableScope() as temp_tables:
            release = _resolve_transactions(batch_df, draft, temp_tables)
            if on_release:
                on_release(release, draft)

    return publish_batches(_with_arrival_index(log), output, on_batch, every)


def _exclude_retracted(version: Version, table: str = "changes") -> DataFrame:
    retractions = version.read("withdrawn").toDF("withdrawn_txn", "withdrawn_in")
    is_retracted = (F.col("txn") == F.col("withdrawn_txn")) & (
        F.col("batch") < F.col("withdrawn_in")
    )
    return version.read(table).join(retractions, is_retracted, "anti").drop("batch")


def read_active_rows(version: Version, table: str = "changes") -> DataFrame:
    """Read a table of released rows, excluding those whose transaction was later retracted."""
    return _exclude_retracted(version, table).drop("arrived")


def stream_request_notifications(
    log: DataFrame, parameters: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Append released default-graph changes that match a registered request to ``notices``."""

    def on_release(release: ReleaseResult, draft: DraftVersion) -> None:
        solutions = release.changes.filter(F.col("g").isNull()).withColumns(
            {"a": F.col("s"), "b": F.col("p"), "c": object_term()}
        )
        matched = bind_each(solutions.drop(*STATEMENT_COLUMNS, "arrived"), parameters)
        draft.append("notices", matched.drop("a", "b", "c"))

    return stream_commits(log, output, every, on_release)
