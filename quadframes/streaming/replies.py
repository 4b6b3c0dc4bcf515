"""Streaming jobs for captured endpoint responses and result files."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quadframes.functions.formats import CSV_LINE_END
from quadframes.functions.terms import Term
from quadframes.operators import replies as reply_operators
from quadframes.operators.exports import results_to_csv
from quadframes.operators.patterns import bind
from quadframes.operators.statements import TRIPLE_COLUMNS
from quadframes.sources.buckets import BucketSpec
from quadframes.sources.text_files import write_lines
from quadframes.sources.versions import DraftVersion
from quadframes.streaming.batches import (
    create_checkpointed_writer,
    publish_batches,
    deduplicate_stream,
)

TRIPLES_LAYOUT = BucketSpec("triples", TRIPLE_COLUMNS)
HOURS_LAYOUT = BucketSpec(
    "hours", ("endpoint", "hour_start"), spread=lambda: F.col("hour_start")
)


def append_rows(
    stream: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Append a stateless stream to Parquet at ``<output>/rows`` with exactly-once semantics."""
    return (
        create_checkpointed_writer(stream, output, every)
        .format("parquet")
        .start(f"{output}/rows")
    )


def _parse_unique_replies(responses: DataFrame) -> DataFrame:
    return reply_operators.parse_responses(responses.dropDuplicates(["doc_id"]))


def _filter_valid_select_replies(batch_df: DataFrame, draft: DraftVersion) -> DataFrame:
    draft.append("rejects", reply_operators.rejects(batch_df))
    return reply_operators.filter_select_responses(batch_df)


def export_bound_csv(
    responses: DataFrame,
    variables: Sequence[str],
    bindings: Mapping[str, Term | str],
    output: str,
    every: str | None = None,
) -> StreamingQuery:
    """Append the results that match the bindings to ``csv`` as text and to ``lines`` as a table."""

    def on_batch(batch_df: DataFrame, draft: DraftVersion) -> None:
        results = reply_operators.parse_results_xml(
            _filter_valid_select_replies(batch_df, draft), variables
        )
        lines = draft.append(
            "lines", results_to_csv(bind(results, **bindings), variables)
        )
        write_lines(lines, draft.add_folder("csv"), CSV_LINE_END)

    return publish_batches(_parse_unique_replies(responses), output, on_batch, every)


def _merge_triple_stats(known: DataFrame, fresh: DataFrame) -> DataFrame:
    per_triple = known.unionByName(fresh).groupBy(*TRIPLE_COLUMNS)
    return per_triple.agg(
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.sum("replies").alias("replies"),
    )


def track_triples(
    responses: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Maintain first/last seen times and response counts in ``triples``, excluding blank nodes."""

    def on_batch(batch_df: DataFrame, draft: DraftVersion) -> None:
        valid_responses = _filter_valid_select_replies(batch_df, draft)
        ground_triples = reply_operators.extract_ground_triples(
            valid_responses, "doc_id", "received_at"
        )
        triple_stats = ground_triples.groupBy(*TRIPLE_COLUMNS).agg(
            F.min("received_at").alias("first_seen"),
            F.max("received_at").alias("last_seen"),
            F.count_distinct("doc_id").alias("replies"),
        )
        TRIPLES_LAYOUT.merge(draft, triple_stats, _merge_triple_stats)

    return publish_batches(_parse_unique_replies(responses), output, on_batch, every)


def track_health(
    responses: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Upsert response counts, failures and latency per endpoint and UTC hour into ``hours``.

    Response bodies are not read.
    """
    response_metadata = responses.select(
        "doc_id", "endpoint", "received_at", "status", "elapsed_ms"
    )
    hourly_metrics = (
        deduplicate_stream(response_metadata, "doc_id")
        .groupBy(
            "endpoint", F.window("received_at", "1 hour")["start"].alias("hour_start")
        )
        .agg(
            F.count("*").alias("replies"),
            F.count_if(reply_operators.is_http_error()).alias("failures"),
            F.avg("elapsed_ms").alias("mean_ms"),
            F.max("elapsed_ms").alias("max_ms"),
        )
    )
    return publish_batches(
        hourly_metrics,
        output,
        lambda batch_df, draft: HOURS_LAYOUT.put(draft, batch_df),
        every,
    )
