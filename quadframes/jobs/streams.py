"""Structured Streaming jobs that process a table incrementally as new files arrive.

Each job processes all available data and then stops. Rerunning with the same ``output`` resumes
from the checkpoint. The functions in ``quadframes.streaming`` can also run on a trigger interval.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadframes.jobs import names
from quadframes.jobs.inputs import (
    ALL_TRIPLES_VARIABLES,
    flatten_file_results,
    read_usable_select_responses,
)
from quadframes.operators.requests import select_triple_requests
from quadframes.plans.lineage import cached
from quadframes.sources.result_files import (
    many_small_files,
    stream_results_xml,
    write_results_xml,
)
from quadframes.sources.tables import Tables, read_table, stream_table
from quadframes.sources.versions import resolve_output_root
from quadframes.streaming import alerts, commits, replies, store, views
from quadframes.streaming.batches import get_current_version


def stream_result_files(
    spark: SparkSession,
    tables: Tables,
    output: str | None = None,
    *,
    deliveries: int = 3,
) -> DataFrame:
    """Write SELECT responses as result files in batches, ingesting each batch as it arrives."""
    output = resolve_output_root(spark, output)
    landing_path = f"{output}/landing"
    batch_column = F.pmod(F.xxhash64("doc_id"), deliveries).alias("lot")
    usable = read_usable_select_responses(spark, tables, keep_bodies=True)
    with cached(
        usable.select("doc_id", "body", batch_column)
    ) as bodies, many_small_files(spark):
        for batch_index in range(deliveries):
            write_results_xml(bodies.filter(F.col("lot") == batch_index), landing_path)
            rows = flatten_file_results(
                stream_results_xml(spark, landing_path, ALL_TRIPLES_VARIABLES)
            )
            replies.append_rows(rows, output).awaitTermination()
    return spark.read.schema(rows.schema).parquet(f"{output}/rows")


def stream_bound_csv(
    spark: SparkSession,
    tables: Tables,
    output: str | None = None,
    *,
    predicate: str = names.PRICE,
) -> DataFrame:
    """Write the ``?a ?b ?c`` results matching ``predicate`` as CSV lines as responses arrive."""
    output = resolve_output_root(spark, output)
    responses = stream_table(spark, tables, "responses")
    bindings = {"b": predicate}
    replies.export_bound_csv(
        responses, ALL_TRIPLES_VARIABLES, bindings, output
    ).awaitTermination()
    return get_current_version(spark, output).read("lines")


def stream_new_triples(
    spark: SparkSession, tables: Tables, output: str | None = None
) -> DataFrame:
    """Track the triples returned by endpoints, with first/last seen times and response counts."""
    output = resolve_output_root(spark, output)
    replies.track_triples(
        stream_table(spark, tables, "responses"), output
    ).awaitTermination()
    return get_current_version(spark, output).read("triples")


def stream_reply_errors(
    spark: SparkSession, tables: Tables, output: str | None = None
) -> DataFrame:
    """Aggregate hourly failure counts and latency per endpoint as responses arrive."""
    output = resolve_output_root(spark, output)
    replies.track_health(
        stream_table(spark, tables, "responses"), output
    ).awaitTermination()
    return get_current_version(spark, output).read("hours")


def stream_commits(
    spark: SparkSession, tables: Tables, output: str | None = None
) -> DataFrame:
    """Buffer each transaction's changes and emit them once it is committed and complete."""
    output = resolve_output_root(spark, output)
    commits.stream_commits(
        stream_table(spark, tables, "txn_log"), output
    ).awaitTermination()
    return commits.read_active_rows(get_current_version(spark, output))


def stream_commits_to_store(
    spark: SparkSession, tables: Tables, output: str | None = None
) -> DataFrame:
    """Update the store from the log stream, applying only complete, committed transactions."""
    output = resolve_output_root(spark, output)
    log = stream_table(spark, tables, "txn_log")
    store.stream_log_to_store(
        read_table(spark, tables, "quads"), log, output
    ).awaitTermination()
    return get_current_version(spark, output).read("quads")


def stream_maintained_view(
    spark: SparkSession, tables: Tables, output: str | None = None
) -> DataFrame:
    """Maintain a view of work and creator counts per organisation from the log stream."""
    output = resolve_output_root(spark, output)
    log = stream_table(spark, tables, "txn_log")
    quads = read_table(spark, tables, "quads")
    query = views.maintain_chain_counts(
        quads, log, names.CREATOR, names.EMPLOYER, output
    )
    query.awaitTermination()
    return get_current_version(spark, output).read("view")


def stream_open_transactions(
    spark: SparkSession,
    tables: Tables,
    output: str | None = None,
    *,
    quiet_minutes: float = 60,
) -> DataFrame:
    """Emit alerts for transactions idle longer than ``quiet_minutes`` with no commit or rollback."""
    output = resolve_output_root(spark, output)
    log = stream_table(spark, tables, "txn_log")
    alerts.monitor_open_transactions(
        log, timedelta(minutes=quiet_minutes), output
    ).awaitTermination()
    return get_current_version(spark, output).read("alerts")


def stream_standing_requests(
    spark: SparkSession, tables: Tables, output: str | None = None
) -> DataFrame:
    """Emit a notification for each committed change that matches a SELECT request's bindings."""
    output = resolve_output_root(spark, output)
    log = stream_table(spark, tables, "txn_log")
    request_bindings = select_triple_requests(
        read_table(spark, tables, "requests"), "select"
    )
    commits.stream_request_notifications(
        log, request_bindings, output
    ).awaitTermination()
    notifications = commits.read_active_rows(
        get_current_version(spark, output), "notices"
    )
    return notifications.select("request_id", "seq", "op", "commit_seq")
