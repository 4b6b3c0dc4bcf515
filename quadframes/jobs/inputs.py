"""Input table readers and helpers shared by multiple jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadframes.operators.patterns import GraphScope, match
from quadframes.operators.replies import (
    parse_distinct_responses,
    filter_select_responses,
)
from quadframes.sources.store import read_store
from quadframes.sources.tables import Tables, read_table

ALL_TRIPLES_VARIABLES = ("a", "b", "c")


def read_default_graph(
    spark: SparkSession, tables: Tables, each_once: bool = True
) -> DataFrame:
    """Read the default graph as ``?a ?b ?c`` solutions, deduplicated if ``each_once`` is set."""
    store = read_store(spark, tables)
    needs_dedup = each_once and not store.is_set
    return match(
        store.near_default_graph(),
        "?a",
        "?b",
        "?c",
        GraphScope.DEFAULT_GRAPH,
        needs_dedup,
    )


def read_select_responses(spark: SparkSession, tables: Tables) -> DataFrame:
    """Read all SELECT responses from the ``responses`` table, including unusable ones."""
    return read_table(spark, tables, "responses").filter(F.col("form") != "ask")


def read_usable_select_responses(
    spark: SparkSession, tables: Tables, keep_bodies: bool = False
) -> DataFrame:
    """Read, deduplicate and parse SELECT responses, keeping only the usable ones."""
    return filter_select_responses(
        parse_distinct_responses(read_select_responses(spark, tables), keep_bodies)
    )


def flatten_file_results(results_df: DataFrame) -> DataFrame:
    """Flatten ``?a ?b ?c`` results into string columns, parsing ``doc_id`` from the file name."""
    return results_df.select(
        F.substring_index("_file", ".", 1).cast("bigint").alias("doc_id"),
        *(F.col(f"{name}.text").alias(name) for name in ALL_TRIPLES_VARIABLES),
        F.col("c.dt").alias("c_dt"),
        F.col("c.lang").alias("c_lang"),
    )
