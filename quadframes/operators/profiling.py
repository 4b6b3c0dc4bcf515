"""Exact profiling statistics and completeness checks for a dataset."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadframes.functions.terms import kind, object_term
from quadframes.operators.statements import TRIPLE_COLUMNS, links, statements
from quadframes.plans.skew import prepare_for_skew_join
from quadframes.vocabulary import RDF_NIL, RDF_TYPE


def predicate_profile(quads: DataFrame) -> DataFrame:
    """Count distinct statements, triples, subjects, objects and graphs per predicate.

    Triples are also counted by object kind. Each count is rolled up from a finer-grained
    aggregate, so no single task processes all of a predicate's rows.
    """
    per_triple = (
        statements(quads).groupBy(*TRIPLE_COLUMNS).agg(F.count("*").alias("statements"))
    )
    per_object = per_triple.groupBy("p", "o", "dt", "lang").agg(
        F.sum("statements").alias("statements"), F.count("*").alias("triples")
    )
    kind_counts = (
        F.sum(F.when(kind(object_term()) == name, F.col("triples")).otherwise(0)).alias(
            column
        )
        for name, column in {
            "iri": "iris",
            "bnode": "blanks",
            "literal": "literals",
        }.items()
    )
    profile = per_object.groupBy("p").agg(
        F.sum("statements").alias("statements"),
        F.sum("triples").alias("triples"),
        F.count("*").alias("objects"),
        *kind_counts,
    )
    for column, name in {"s": "subjects", "g": "graphs"}.items():
        counts = (
            quads.select("p", column)
            .distinct()
            .groupBy("p")
            .agg(F.count("*").alias(name))
        )
        profile = profile.join(counts, "p")
    return profile.select(
        "p",
        "statements",
        "triples",
        "subjects",
        "objects",
        "graphs",
        "iris",
        "blanks",
        "literals",
    )


def count_class_links(quads: DataFrame) -> DataFrame:
    """Count links and distinct subjects per subject class, predicate and object class.

    Links are pre-aggregated per subject and object class before the subject class join fans out.
    """
    is_type = F.col("p") == RDF_TYPE
    classes = links(quads.filter(is_type)).select("s", "o")
    per_subject = (
        links(quads.filter(~is_type))
        .join(classes.toDF("o", "o_class"), "o", "left")
        .groupBy("s", "p", "o_class")
        .agg(F.count("*").alias("links"))
    )
    return (
        prepare_for_skew_join(per_subject)
        .join(classes.toDF("s", "s_class"), "s", "left")
        .groupBy("s_class", "p", "o_class")
        .agg(F.sum("links").alias("links"), F.count("*").alias("subjects"))
    )


def dangling_links(quads: DataFrame) -> DataFrame:
    """Find link targets that are never a subject, ignoring ``rdf:type`` links and ``rdf:nil``."""
    references = links(quads.filter((F.col("p") != RDF_TYPE) & (F.col("o") != RDF_NIL)))
    subjects = quads.select(F.col("s").alias("o")).distinct()
    per_predicate = (
        references.join(prepare_for_skew_join(subjects), "o", "anti")
        .groupBy(F.col("o").alias("target"), "p")
        .agg(F.count("*").alias("links"), F.min("s").alias("source"))
    )
    return per_predicate.groupBy("target").agg(
        F.sum("links").alias("links"),
        F.count("*").alias("predicates"),
        F.min("source").alias("first_source"),
    )
