"""Alerts for idle transactions that have not been committed or rolled back."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quadframes.operators.transactions import is_change, is_transaction_end
from quadframes.sources.versions import DraftVersion
from quadframes.streaming.batches import publish_batches, deduplicate_stream


def monitor_open_transactions(
    log: DataFrame, idle_timeout: timedelta, output: str, every: str | None = None
) -> StreamingQuery:
    """Track open transactions in ``open`` and those exceeding ``idle_timeout`` in ``alerts``.

    Idle time is measured against the maximum event time (``ts``) seen so far. Each batch rewrites
    only open transactions. A late commit or rollback clears the transaction's alert.
    """
    events = log.select(
        "seq",
        "txn",
        "ts",
        is_change().alias("change"),
        is_transaction_end().alias("end"),
    )
    txn_summaries = (
        deduplicate_stream(events, "seq")
        .groupBy("txn")
        .agg(
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            F.count_if("change").alias("changes"),
            F.bool_or("end").alias("ended"),
        )
    )
    last_seen = F.unix_micros("last_ts")

    def on_batch(updated_txns: DataFrame, draft: DraftVersion) -> None:
        previous_max_time = F.lit(draft.notes.get("clock")).cast("bigint")
        (max_event_time,) = updated_txns.agg(
            F.greatest(F.max(last_seen), previous_max_time)
        ).first()
        draft.notes["clock"] = max_event_time
        open_txns = updated_txns.filter(~F.col("ended")).drop("ended")
        if "open" in draft.tables:
            open_txns = (
                draft.read("open").join(updated_txns, "txn", "anti").union(open_txns)
            )
        is_idle = last_seen + idle_timeout // timedelta(microseconds=1) < F.lit(
            max_event_time
        )
        draft.write("alerts", draft.write("open", open_txns).filter(is_idle))

    return publish_batches(txn_summaries, output, on_batch, every)
