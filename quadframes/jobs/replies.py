"""Jobs that process ``responses``, the table of responses captured from remote endpoints."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DecimalType,
    LongType,
    StringType,
    TimestampType,
)

from quadframes.functions.literals import number
from quadframes.functions.terms import is_iri
from quadframes.jobs import inputs, names
from quadframes.operators import exports, replies, updates
from quadframes.operators.handlers import (
    FingerprintHandler,
    ResultHandler,
    handle_replies,
)
from quadframes.operators.joins import optional
from quadframes.operators.patterns import match_links
from quadframes.operators.reconciliation import reconcile
from quadframes.operators.solutions import decode_literals
from quadframes.plans.lineage import cached, materialize
from quadframes.sources.result_files import (
    many_small_files,
    read_results_xml,
    write_results_xml,
)
from quadframes.sources.store import read_store, update_store
from quadframes.sources.tables import Tables, read_table
from quadframes.sources.text_files import write_documents
from quadframes.sources.versions import DraftVersion, publish, publish_table


@contextmanager
def _ingestion_context(
    spark: SparkSession,
    tables: Tables,
    output: str | None,
    having: tuple[str, ...] = (),
) -> Iterator[tuple[DataFrame, DraftVersion]]:
    """Yield the usable SELECT responses and a draft version with the rejects quarantined."""
    responses = inputs.read_select_responses(spark, tables)
    with publish(spark, output) as draft, cached(
        replies.parse_distinct_responses(responses)
    ) as parsed:
        draft.write("rejects", replies.rejects(parsed))
        yield replies.filter_select_responses(parsed, having), draft


def triage_replies(
    spark: SparkSession, tables: Tables, output: str | None = None
) -> DataFrame:
    """Split responses into ``usable`` and ``rejects``, and return each outcome and message."""
    responses = read_table(spark, tables, "responses")
    columns = [*responses.columns, "outcome", "message"]
    with publish(spark, output) as draft:
        usable, rejects = draft.split(
            replies.split_responses(responses),
            F.col("side"),
            usable=columns,
            rejects=columns,
        )
    return usable.union(rejects).select("doc_id", "status", "outcome", "message")


def ingest_select_replies(
    spark: SparkSession, tables: Tables, output: str | None = None
) -> DataFrame:
    """Parse SELECT responses into ``terms``, one row per result and variable, in document order."""
    with _ingestion_context(spark, tables, output) as (usable, draft):
        return draft.write("terms", replies.result_cells(usable))


def ingest_ask_replies(
    spark: SparkSession, tables: Tables, output: str | None = None
) -> DataFrame:
    """Parse ASK responses into ``answers``; failed responses produce null rather than false."""
    responses = read_table(spark, tables, "responses").filter(F.col("form") == "ask")
    with publish(spark, output) as draft, cached(
        replies.parse_distinct_responses(responses)
    ) as parsed:
        draft.write("rejects", replies.rejects(parsed))
        answers = replies.parse_ask_xml(parsed).select(
            "doc_id", "query_id", "answer", "failed"
        )
        return draft.write("answers", answers)


def load_result_files(
    spark: SparkSession, tables: Tables, output: str | None = None
) -> DataFrame:
    """Archive SELECT responses as XML in the ``files`` folder, then load them into ``rows``."""
    with publish(spark, output) as draft, many_small_files(spark):
        folder = draft.add_folder("files")
        write_results_xml(
            inputs.read_usable_select_responses(spark, tables, keep_bodies=True), folder
        )
        results = read_results_xml(spark, folder, inputs.ALL_TRIPLES_VARIABLES)
        return draft.write("rows", inputs.flatten_file_results(results))


def replies_to_csv(
    spark: SparkSession, tables: Tables, output: str | None = None
) -> DataFrame:
    """Export each SELECT response as a SPARQL CSV document named ``<doc_id>.csv``."""
    with _ingestion_context(spark, tables, output) as (usable, draft):
        documents = draft.write("documents", exports.csv_documents(usable))
        file_name = F.format_string("%d.csv", "doc_id")
        write_documents(documents, file_name, F.col("csv"), draft.add_folder("files"))
        return documents


def replies_to_json(
    spark: SparkSession, tables: Tables, output: str | None = None
) -> DataFrame:
    """Export results as SPARQL JSON objects in JSON Lines format, alongside a ``headers`` table."""
    with _ingestion_context(spark, tables, output) as (usable, draft):
        draft.write("headers", usable.select("doc_id", "variables"))
        folder = draft.add_folder("bindings")
        bindings = exports.json_bindings(usable).withColumn("bound", F.size("binding"))
        bindings.write.json(folder, ignoreNullFields=True)
    saved_bindings = spark.read.json(
        folder, "doc_id bigint, row_no int, bound int, binding string"
    )
    return saved_bindings.withColumnRenamed("binding", "json")


def replies_to_json_documents(
    spark: SparkSession, tables: Tables, output: str | None = None
) -> DataFrame:
    """Export each SELECT response as a complete SPARQL JSON document named ``<doc_id>.json``."""
    with _ingestion_context(spark, tables, output) as (usable, draft):
        documents = draft.write("documents", exports.json_documents(usable))
        file_name = F.format_string("%d.json", "doc_id")
        write_documents(documents, file_name, F.col("json"), draft.add_folder("files"))
        return documents


def replies_to_handler(
    spark: SparkSession,
    tables: Tables,
    output: str | None = None,
    *,
    handler: Callable[[], ResultHandler] = FingerprintHandler,
    schema: str = FingerprintHandler.SCHEMA,
) -> DataFrame:
    """Process each SELECT response with a new handler instance and publish the results."""
    with _ingestion_context(spark, tables, output) as (usable, draft):
        return draft.write("handled", handle_replies(usable, handler, schema))


def replies_to_typed_table(
    spark: SparkSession, tables: Tables, output: str | None = None
) -> DataFrame:
    """Convert responses with a ``work`` variable to a typed table; invalid values become null."""
    column_types = {
        "label": StringType(),
        "price": DecimalType(18, 2),
        "copies": LongType(),
        "published": TimestampType(),
        "available": BooleanType(),
    }
    with _ingestion_context(spark, tables, output, having=("work",)) as (usable, draft):
        results = replies.parse_results_xml(usable, ["work", "rating", *column_types])
        typed_results = decode_literals(
            results.withColumn("label_lang", F.col("label.lang")), column_types
        )
        works = typed_results.select(
            "doc_id",
            "row_no",
            F.when(is_iri(F.col("work")), F.col("work.text")).alias("work"),
            "label",
            "label_lang",
            "price",
            number(F.col("rating")).alias("rating"),
            "copies",
            "published",
            "available",
        )
        return draft.write("works", works)


def harvest_replies_into_store(
    spark: SparkSession, tables: Tables, output: str | None = None
) -> DataFrame:
    """Insert the triples from responses into the store, using one named graph per endpoint."""
    with _ingestion_context(
        spark, tables, output, having=inputs.ALL_TRIPLES_VARIABLES
    ) as (usable, draft):
        statements = replies.extract_statements(usable)
        draft.write("skipped", statements.filter(F.col("reason").isNotNull()))
        valid_statements = statements.filter(F.col("reason").isNull())
        return update_store(
            draft, read_store(spark, tables), updates.adding(valid_statements)
        )


def reconcile_endpoint_values(
    spark: SparkSession, tables: Tables, output: str | None = None
) -> DataFrame:
    """Publish the ``values`` reported by the most endpoints for single-valued properties."""
    endpoint_triples = replies.extract_ground_triples(
        inputs.read_usable_select_responses(spark, tables), "endpoint", "received_at"
    )
    quads = read_table(spark, tables, "quads")
    ontology = read_table(spark, tables, "ontology")
    return publish_table(output, "values", reconcile(endpoint_triples, quads, ontology))


def list_reply_variables(spark: SparkSession, tables: Tables) -> DataFrame:
    """Profile response schemas by listing each response's variables and their binding counts."""
    return replies.result_variables(inputs.read_usable_select_responses(spark, tables))


def join_replies_with_store(spark: SparkSession, tables: Tables) -> DataFrame:
    """Left join the people returned by endpoints with their employers in the store."""
    person_responses = replies.filter_select_responses(
        inputs.read_usable_select_responses(spark, tables), having=["person"]
    )
    results = replies.parse_results_xml(person_responses, ["person", "name"]).select(
        "doc_id",
        "row_no",
        F.when(is_iri(F.col("person")), F.col("person.text")).alias("iri"),
        F.col("person.text").alias("person"),
        F.col("name.text").alias("name"),
    )
    employers = match_links(
        read_table(spark, tables, "quads"), "?iri", names.EMPLOYER, "?org"
    )
    return optional(materialize(results), employers).select(
        "doc_id", "row_no", "org", "person", "name"
    )


def compare_mirror_replies(spark: SparkSession, tables: Tables) -> DataFrame:
    """Check whether endpoints returned the same results for the same SELECT query."""
    return replies.compare_mirrors(inputs.read_usable_select_responses(spark, tables))


def find_unanswered_queries(spark: SparkSession, tables: Tables) -> DataFrame:
    """List the queries with no usable response from an endpoint so they can be retried."""
    parsed = replies.parse_distinct_responses(read_table(spark, tables, "responses"))
    return replies.unanswered(materialize(replies.summarize_attempts(parsed)))
