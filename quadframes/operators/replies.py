"""Validate and decode captured SPARQL endpoint responses.

``parse_distinct_responses`` parses each body once. The other operators consume its output, where
``variables`` is the header and ``results`` holds one bindings array per result, in document order.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadframes.functions import terms
from quadframes.functions.formats import format_json
from quadframes.functions.variables import optional_variable
from quadframes.operators.statements import is_valid_statement
from quadframes.plans.skew import prepare_for_skew_join
from quadframes.sources import result_xml

HTTP_OK = 200
USABLE = "usable"


def is_http_error() -> Column:
    """Check whether the status is null or not 200. Both 204 and 206 count as errors."""
    return ~F.col("status").eqNullSafe(HTTP_OK)


def is_usable() -> Column:
    """Check whether a parsed response passed validation."""
    return F.col("outcome") == USABLE


def parse_responses(responses: DataFrame, keep_bodies: bool = False) -> DataFrame:
    """Add ``outcome``, ``message``, ``variables``, ``results`` and ``boolean`` columns.

    Malformed bodies never raise. The body of a usable response is set to null after decoding,
    unless ``keep_bodies`` is true.
    """
    body, document = F.col("body"), F.col("_document")
    results = document["results"]["result"]
    has_answer = F.when(
        F.col("form") == "ask", document["boolean"].isNotNull()
    ).otherwise(document["results"].isNotNull())
    outcome = (
        F.when(is_http_error(), "http_error")
        .when(result_xml.is_malformed(document), "malformed")
        .when(~has_answer, "no_answer")
        .when(F.exists(results, result_xml.has_nested_triple), "nested_triple")
        .otherwise(USABLE)
    )
    status_line = F.format_string("Server returned status %s", "status")
    message = F.when(~terms.is_whitespace(body), body).otherwise(status_line)
    # The explode blocks predicate pushdown, so downstream filters cannot re-parse the body.
    parse_expr = F.explode(
        F.array(F.when(~is_http_error(), result_xml.parse_document(body)))
    )
    parsed = responses.withColumn("_document", parse_expr).select(
        *responses.columns,
        outcome.alias("outcome"),
        F.when(is_http_error(), message).alias("message"),
        result_xml.get_variable_names(document).alias("variables"),
        F.coalesce(F.transform(results, result_xml.decode_result), F.array()).alias(
            "results"
        ),
        document["boolean"].alias("boolean"),
    )
    return (
        parsed if keep_bodies else parsed.withColumn("body", F.when(~is_usable(), body))
    )


def parse_distinct_responses(
    responses: DataFrame, keep_bodies: bool = False
) -> DataFrame:
    """Deduplicate responses by ``doc_id``, then apply ``parse_responses``."""
    return parse_responses(responses.dropDuplicates(["doc_id"]), keep_bodies)


def rejects(responses: DataFrame) -> DataFrame:
    """Return the parsed responses that failed validation, with the reason for each."""
    return responses.filter(~is_usable()).drop("variables", "results", "boolean")


def split_responses(responses: DataFrame) -> DataFrame:
    """Deduplicate raw responses and tag each with its outcome and ``side`` (usable or rejects)."""
    parsed = parse_distinct_responses(responses, keep_bodies=True).drop(
        "variables", "results", "boolean"
    )
    return parsed.withColumn("side", F.when(is_usable(), "usable").otherwise("rejects"))


def filter_select_responses(
    responses: DataFrame, having: Sequence[str] = ()
) -> DataFrame:
    """Return the usable SELECT responses whose header contains every variable in ``having``."""
    filtered = responses.filter(is_usable() & (F.col("form") != "ask"))
    for name in having:
        filtered = filtered.filter(F.array_contains("variables", name))
    return filtered


def result_rows() -> Column:
    """Return a response's results as arrays of terms in header order, with null where unbound."""
    return F.transform(
        "results", lambda row: result_xml.get_bound_terms(row, F.col("variables"))
    )


def parse_results_xml(
    responses: DataFrame, variables: Sequence[str], keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Explode results into rows with the ``keep`` columns, ``row_no`` and one term per variable."""
    rows = responses.select(*keep, F.posexplode("results").alias("row_no", "_bindings"))
    variable_cols = [
        optional_variable(
            result_xml.get_bound_term(F.col("_bindings"), F.lit(name)), name
        )
        for name in variables
    ]
    return rows.select(*keep, "row_no", *variable_cols)


def extract_ground_triples(responses: DataFrame, *keep: str) -> DataFrame:
    """Extract ``?a ?b ?c`` triples that have no blank nodes, along with the ``keep`` columns."""
    a, b, c = F.col("a"), F.col("b"), F.col("c")
    is_ground = (
        terms.is_iri(a) & terms.is_iri(b) & (terms.is_iri(c) | terms.is_literal(c))
    )
    results = parse_results_xml(responses, ["a", "b", "c"], keep).filter(is_ground)
    triple = a["text"].alias("s"), b["text"].alias("p"), *terms.object_columns(c)
    return results.select(*triple, *keep)


def result_cells(responses: DataFrame) -> DataFrame:
    """Return one row per result and variable. This long format supports any mix of headers."""
    rows = responses.select(
        "doc_id", "variables", F.posexplode("results").alias("row_no", "row")
    )
    ordered_terms = result_xml.get_bound_terms(F.col("row"), F.col("variables"))
    value = F.col("term")
    return rows.select("*", F.posexplode(ordered_terms).alias("var_no", "term")).select(
        "doc_id",
        "row_no",
        "var_no",
        F.get("variables", "var_no").alias("variable"),
        terms.kind(value).alias("kind"),
        value["text"].alias("value"),
        value["dt"].alias("dt"),
        value["lang"].alias("lang"),
    )


def result_variables(responses: DataFrame) -> DataFrame:
    """List each response's variables in order, with total and bound result counts."""

    def count_bindings(name: Column) -> Column:
        bound = F.filter(
            "results", lambda row: result_xml.get_bound_term(row, name).isNotNull()
        )
        return F.struct(
            name.alias("variable"),
            F.size("results").alias("results"),
            F.size(bound).alias("bound"),
        )

    counts = F.posexplode(F.transform("variables", count_bindings)).alias(
        "var_no", "usage"
    )
    return responses.select("doc_id", counts).select("doc_id", "var_no", "usage.*")


def parse_ask_xml(responses: DataFrame) -> DataFrame:
    """Add ``answer`` and ``failed`` to ASK responses. On failure ``answer`` is null, not false."""
    failed = ~is_usable()
    is_true = F.col("boolean").rlike(r"(?i)\A[ \t\r\n]*true[ \t\r\n]*\z")
    return responses.withColumns({"answer": F.when(~failed, is_true), "failed": failed})


def scope_blank_node(value: Column, doc_id: Column) -> Column:
    """Prefix a blank node label with ``doc_id``, since labels are local to their response."""
    label = F.format_string("_:d%s_%s", doc_id, terms.blank_label(value["text"]))
    return F.when(terms.is_blank_node(value), terms.term(label)).otherwise(value)


def extract_statements(responses: DataFrame) -> DataFrame:
    """Convert each ``?a ?b ?c`` result to a statement, using its endpoint as the named graph.

    ``reason`` is null for valid statements and holds the rejection reason otherwise.
    """
    rows = parse_results_xml(responses, ["a", "b", "c"], keep=["doc_id", "endpoint"])
    a = F.col("a")
    b = F.col("b")
    c = F.col("c")
    doc_id = F.col("doc_id")
    statements = rows.select(
        "doc_id",
        "row_no",
        scope_blank_node(a, doc_id)["text"].alias("s"),
        b["text"].alias("p"),
        *terms.object_columns(scope_blank_node(c, doc_id)),
        F.col("endpoint").alias("g"),
        (terms.is_resource(a) & terms.is_iri(b) & c.isNotNull()).alias("_legal"),
    )
    reason = F.when(~F.col("_legal"), "not_a_statement").when(
        ~is_valid_statement(), "invalid_iri"
    )
    return statements.withColumn("reason", reason).drop("_legal")


def _digest(value: Column) -> Column:
    return F.sha2(format_json(value), 256)


def compare_mirrors(responses: DataFrame) -> DataFrame:
    """Compare the latest response per endpoint for each query answered by multiple endpoints.

    Each response is first reduced to an order-sensitive and an order-insensitive digest, which
    avoids shuffling the results or comparing endpoints pairwise.
    """

    def strip_blank_label(value: Column) -> Column:
        placeholder = terms.term(F.lit(terms.BLANK_PREFIX))
        return F.when(terms.is_blank_node(value), placeholder).otherwise(value)

    rows = F.transform(
        result_rows(), lambda row: format_json(F.transform(row, strip_blank_label))
    )
    summary = F.struct(
        "received_at",
        "doc_id",
        F.size("rows").alias("size"),
        _digest(F.struct("variables", "rows")).alias("ordered"),
        _digest(F.struct("variables", F.sort_array("rows"))).alias("unordered"),
    )
    latest = (
        responses.withColumn("rows", rows)
        .groupBy("query_id", "endpoint")
        .agg(F.max(summary).alias("reply"))
        .select("query_id", "reply.*")
    )
    verdict = (
        F.when(F.min("ordered") == F.max("ordered"), "identical")
        .when(F.min("unordered") == F.max("unordered"), "reordered")
        .otherwise("different")
    )
    comparison = latest.groupBy("query_id").agg(
        F.count("*").cast("int").alias("endpoints"),
        F.min("size").alias("fewest"),
        F.max("size").alias("most"),
        verdict.alias("verdict"),
    )
    return comparison.filter(F.col("endpoints") > 1)


def summarize_attempts(responses: DataFrame) -> DataFrame:
    """Return attempt count, latest response and whether any was usable, per query and endpoint."""
    latest = F.max(F.struct("received_at", "doc_id", "status"))
    return responses.groupBy("query_id", "endpoint").agg(
        F.count("*").cast("int").alias("attempts"),
        latest["doc_id"].alias("last_doc_id"),
        latest["received_at"].alias("last_at"),
        latest["status"].alias("last_status"),
        F.bool_or(is_usable()).alias("answered"),
    )


def unanswered(attempts: DataFrame) -> DataFrame:
    """Return unanswered ``summarize_attempts`` rows, flagging queries that a mirror answered."""
    per_query = attempts.groupBy("query_id").agg(
        F.bool_or("answered").alias("answered_elsewhere")
    )
    failed_attempts = attempts.filter(~F.col("answered")).drop("answered")
    return failed_attempts.join(prepare_for_skew_join(per_query), "query_id")
