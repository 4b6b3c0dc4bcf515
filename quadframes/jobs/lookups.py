"""Jobs that match a single triple pattern: with bindings, per request, by graph or by text."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadframes.functions.terms import Term, literal, null_text, object_columns
from quadframes.functions.text import contains_ignore_case, language_matches
from quadframes.jobs import names
from quadframes.jobs.inputs import read_default_graph
from quadframes.operators import requests
from quadframes.operators.patterns import GraphScope, ask_all, bind, match, match_links
from quadframes.operators.solutions import distinct
from quadframes.operators.statements import triples
from quadframes.sources.tables import Tables, read_table
from quadframes.sources.versions import publish_table
from quadframes.vocabulary import RDF_TYPE

HEALTH_CHECK_BINDINGS = {
    "any": {},
    "predicate": {"b": names.LIKES},
    "literal": {"c": literal("not existing")},
    "statement": {
        "a": names.MAIN_CATALOG,
        "b": RDF_TYPE,
        "c": names.CLASS_PREFIX + "Catalog",
    },
}


def select_bound(
    spark: SparkSession,
    tables: Tables,
    *,
    a: str | None = None,
    b: str | None = None,
    c: Term | str | None = names.PERSON_PREFIX + "0",
) -> DataFrame:
    """Select ``?a ?b ?c`` from the default graph with optional bindings; None means unbound."""
    bindings = {
        name: value
        for name, value in {"a": a, "b": b, "c": c}.items()
        if value is not None
    }
    matches_df = bind(read_default_graph(spark, tables), **bindings)
    return matches_df.select("a", "b", F.col("c.text").alias("c"))


def ask_bound(
    spark: SparkSession,
    tables: Tables,
    *,
    binding_sets: dict[str, dict[str, Term | str]] = HEALTH_CHECK_BINDINGS,
) -> DataFrame:
    """Check whether each named set of bindings matches any statement in the default graph."""
    return ask_all(read_default_graph(spark, tables, each_once=False), binding_sets)


def select_per_request(
    spark: SparkSession, tables: Tables, output: str | None = None
) -> DataFrame:
    """Evaluate a table of parameterized SELECT requests and publish the results as ``answers``."""
    requests_df = requests.select_triple_requests(
        read_table(spark, tables, "requests"), "select"
    )
    matches_df = requests.bind_each(read_default_graph(spark, tables), requests_df)
    flattened_df = matches_df.select("request_id", "a", "b", "c.*").withColumnsRenamed(
        {"text": "c", "dt": "c_dt", "lang": "c_lang"}
    )
    return publish_table(output, "answers", flattened_df)


def ask_per_request(
    spark: SparkSession, tables: Tables, output: str | None = None
) -> DataFrame:
    """Evaluate a table of parameterized ASK requests and publish the boolean ``answers``."""
    requests_df = requests.select_triple_requests(
        read_table(spark, tables, "requests"), "ask"
    )
    answers_df = requests.ask_each(
        read_default_graph(spark, tables, each_once=False), requests_df
    )
    return publish_table(output, "answers", answers_df.select("request_id", "answer"))


def match_by_graph_scope(
    spark: SparkSession,
    tables: Tables,
    *,
    predicate: str = names.LABEL,
    graph: str = names.CORE_GRAPH,
) -> DataFrame:
    """Match one predicate in the default graph, in one named graph and across all named graphs."""
    quads_df = read_table(spark, tables, "quads")

    def match_in_scope(scope: GraphScope | str) -> DataFrame:
        return match(quads_df, "?s", predicate, "?o", scope)

    matches_by_scope = {
        "default": match_in_scope(GraphScope.DEFAULT_GRAPH).withColumn(
            "g", null_text()
        ),
        "fixed": match_in_scope(graph).withColumn("g", F.lit(graph)),
        "variable": match_in_scope("?g"),
    }
    labeled_dfs = (
        matches_df.select(
            F.lit(scope).alias("scope"), "s", *object_columns(F.col("o")), "g"
        )
        for scope, matches_df in matches_by_scope.items()
    )
    return reduce(DataFrame.union, labeled_dfs)


def match_repeated_variable(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return the resource and predicate of each self-loop."""
    return match_links(read_table(spark, tables, "quads"), "?x", "?p", "?x")


def filter_by_language_and_text(
    spark: SparkSession, tables: Tables, *, language: str = "en", substring: str = "vel"
) -> DataFrame:
    """Filter labels and summaries by language range and a case-insensitive substring match."""
    is_text = F.col("p").isin(names.LABEL, names.SUMMARY) & F.col("dt").isNotNull()
    is_match = language_matches(F.col("lang"), language) & contains_ignore_case(
        F.col("o"), substring
    )
    return triples(read_table(spark, tables, "quads").filter(is_text & is_match))


def distinct_terms(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return the distinct object terms for each predicate."""
    matches_df = match(
        read_table(spark, tables, "quads"), "?s", "?p", "?o", distinct=False
    )
    return distinct(matches_df.select("p", *object_columns(F.col("o"))))
