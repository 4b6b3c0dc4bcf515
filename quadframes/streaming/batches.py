"""Helpers for streams that publish exactly one output version per micro-batch."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from quadframes.plans.lineage import cached
from quadframes.sources.versions import DraftVersion, Version, latest_version, publish


def deduplicate_stream(stream: DataFrame, key: str) -> DataFrame:
    """Deduplicate a stream on a numeric key, regardless of how late duplicates arrive.

    Unlike the batch operator, streaming ``dropDuplicates`` shuffles every duplicate. Deduplicating
    each Arrow batch first prevents a hot key from overloading one task. This sends the rows
    through Python, so they should be narrow.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, first_indices = np.unique(batch[key].to_numpy(), return_index=True)
            yield batch.take(first_indices)

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates([key])


def create_checkpointed_writer(
    stream: DataFrame, output: str, every: str | None
) -> DataStreamWriter:
    """Create a writer with trigger interval ``every`` (e.g. ``"1 minute"``) or ``availableNow``."""
    writer = stream.writeStream.option("checkpointLocation", f"{output}/_checkpoint")
    return (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )


def publish_initial_version(
    spark: SparkSession, output: str, initialize: Callable[[DraftVersion], object]
) -> None:
    """Publish a stream's initial tables if the output has no version yet."""
    if latest_version(spark, output) is None:
        with publish(spark, output) as draft:
            draft.notes["batch"] = -1
            initialize(draft)


def publish_batches(
    stream: DataFrame,
    output: str,
    on_batch: Callable[[DataFrame, DraftVersion], object],
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that calls ``on_batch`` to write each batch as a new version of ``output``.

    Spark replays interrupted batches, so publishing is idempotent. An unpublished batch has no
    visible output and is written again. An already published batch is detected by its batch ID
    and skipped.
    """
    spark = stream.sparkSession

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        previous = latest_version(spark, output)
        last_batch_id = previous.notes["batch"] if previous else -1
        if batch_id < last_batch_id:
            raise ValueError(f"the checkpoint of {output} is older than its tables")
        if batch_id == last_batch_id:
            # Streaming state is only committed once the batch has been fully consumed.
            batch_df.write.format("noop").mode("append").save()
            return
        with publish(spark, output, carry_over=True) as draft, cached(
            batch_df
        ) as cached_df:
            draft.notes["batch"] = batch_id
            on_batch(cached_df, draft)

    return (
        create_checkpointed_writer(stream, output, every)
        .outputMode("update")
        .foreachBatch(process_batch)
        .start()
    )


def get_current_version(spark: SparkSession, output: str) -> Version:
    """Return a stream's latest published version, or raise ``FileNotFoundError`` if it has none."""
    version = latest_version(spark, output)
    if version is None:
        raise FileNotFoundError(f"no batch has been published to {output} yet")
    return version
