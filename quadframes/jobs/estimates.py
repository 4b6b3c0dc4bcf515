"""Jobs that estimate statistics with sketches to avoid the full shuffle of exact counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadframes.functions.terms import is_iri
from quadframes.jobs.inputs import read_usable_select_responses
from quadframes.operators import sketches
from quadframes.operators.replies import result_rows
from quadframes.sources.tables import Tables, read_table

QUANTILES = {"q50": 0.5, "q90": 0.9, "q99": 0.99}


def approx_distinct_terms(spark: SparkSession, tables: Tables) -> DataFrame:
    """Estimate distinct subject and object counts per graph and for the whole store."""
    return sketches.distinct_terms_per_graph(read_table(spark, tables, "quads"))


def approx_value_quantiles(
    spark: SparkSession, tables: Tables, *, quantiles: dict[str, float] = QUANTILES
) -> DataFrame:
    """Estimate quantiles of the numeric values for each predicate."""
    return sketches.value_quantiles(read_table(spark, tables, "quads"), quantiles)


def approx_frequent_terms(
    spark: SparkSession, tables: Tables, *, share: float = 0.002
) -> DataFrame:
    """Find the subjects and objects that occur in at least a given share of the store's rows."""
    return sketches.frequent_terms(read_table(spark, tables, "quads"), share)


def approx_endpoint_overlap(spark: SparkSession, tables: Tables) -> DataFrame:
    """Estimate the pairwise IRI overlap between endpoints to help choose which ones to query."""
    responses_df = read_usable_select_responses(spark, tables)
    terms_df = responses_df.select(
        "endpoint", F.explode(F.flatten(result_rows())).alias("term")
    )
    iris_df = terms_df.filter(is_iri(F.col("term"))).select("endpoint", "term.text")
    return sketches.estimate_set_overlaps(iris_df).toDF(
        "endpoint_a", "endpoint_b", "iris_a", "iris_b", "jaccard"
    )
