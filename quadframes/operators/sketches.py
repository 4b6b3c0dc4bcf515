"""Single-pass approximate statistics using mergeable sketches, so only summaries are shuffled."""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadframes.functions.formats import format_json
from quadframes.functions.literals import number
from quadframes.functions.terms import TERM_SCHEMA, null_text, object_term, term
from quadframes.operators.statements import TRIPLE_COLUMNS
from quadframes.plans.numbering import add_row_index

# 2 ** 14 registers or retained hashes give a standard error of about 0.8%.
SKETCH_BITS = 14
QUANTILE_ACCURACY = 1_000

# Pre-aggregate each key's sketches into this many buckets so that no single task merges them all.
MERGE_BUCKETS = 256


def _lane() -> Column:
    return (F.spark_partition_id() % MERGE_BUCKETS).alias("lane")


def distinct_terms_per_graph(quads: DataFrame) -> DataFrame:
    """Count rows and estimate distinct subjects and objects, per graph and overall (``all``)."""
    # xxhash64 skips nulls, so the null flag distinguishes a datatype from an identical language tag.
    hashes = {
        "subjects": F.xxhash64("s"),
        "objects": F.xxhash64("o", "dt", F.col("dt").isNull(), "lang"),
    }
    per_graph = quads.groupBy("g").agg(
        F.count("*").alias("n_rows"),
        *(
            F.hll_sketch_agg(value, SKETCH_BITS).alias(name)
            for name, value in hashes.items()
        ),
    )
    merge_aggs = [
        F.coalesce(F.sum("n_rows"), F.lit(0)).alias("n_rows"),
        *(F.hll_union_agg(name).alias(name) for name in hashes),
    ]
    overall = (
        per_graph.groupBy(F.pmod(F.hash("g"), MERGE_BUCKETS))
        .agg(*merge_aggs)
        .agg(*merge_aggs)
    )
    counts = ["n_rows", *(F.hll_sketch_estimate(name).alias(name) for name in hashes)]
    return per_graph.select(F.lit("graph").alias("scope"), "g", *counts).union(
        overall.select(F.lit("all"), null_text(), *counts)
    )


def value_quantiles(quads: DataFrame, quantiles: Mapping[str, float]) -> DataFrame:
    """Summarize numeric values per predicate: exact count, min and max, and approximate quantiles."""
    values_df = quads.select(*TRIPLE_COLUMNS, number(object_term()).alias("value"))
    estimates = F.percentile_approx(
        "value", list(quantiles.values()), QUANTILE_ACCURACY
    )
    return (
        values_df.filter(F.col("dt").isNotNull() & F.col("value").isNotNull())
        .distinct()
        .groupBy("p")
        .agg(
            F.count("*").alias("n"),
            F.min("value").alias("lowest"),
            F.max("value").alias("highest"),
            *(estimates[index].alias(name) for index, name in enumerate(quantiles)),
        )
    )


def frequent_terms(quads: DataFrame, min_fraction: float) -> DataFrame:
    """Return the subjects and objects that occur in at least ``min_fraction`` of the rows.

    The Misra-Gries sketch overcounts by less than 20% of that threshold and never undercounts, so
    there are no false negatives and no term below 80% of the threshold is reported.
    """
    max_items_tracked = math.ceil(15 / min_fraction)
    k = math.ceil(2 / min_fraction)
    roles = F.stack(
        F.lit(2), F.lit("subject"), "s", F.lit("object"), format_json(object_term())
    ).alias("role", "item")
    partial_sketches = (
        quads.select(roles, _lane())
        .groupBy("role", "lane")
        .agg(
            F.count("*").alias("n_rows"),
            F.expr(f"approx_top_k_accumulate(item, {max_items_tracked})").alias(
                "sketch"
            ),
        )
    )
    top_k = F.expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_items_tracked}), {k})"
    )
    merged = partial_sketches.groupBy("role").agg(
        F.sum("n_rows").alias("n_rows"), top_k.alias("top")
    )
    value = F.when(F.col("role") == "subject", term(F.col("item"))).otherwise(
        F.from_json("item", TERM_SCHEMA)
    )
    return (
        merged.select("role", "n_rows", F.inline("top"))
        .filter(F.col("count") / F.col("n_rows") >= min_fraction)
        .select("role", value.alias("term"), "count")
        .select("role", "term.*", "count")
        .toDF("role", "value", "dt", "lang", "estimate")
    )


def estimate_set_overlaps(members: DataFrame) -> DataFrame:
    """Estimate ``(a, b, size_a, size_b, jaccard)`` per pair of sets from (set name, member) rows.

    Each set is first aggregated into a fixed-size theta sketch to avoid a self-join on members.
    """
    member_hash = F.xxhash64("member")
    sketches = (
        members.toDF("name", "member")
        .groupBy("name")
        .agg(F.theta_sketch_agg(member_hash, SKETCH_BITS).alias("sketch"))
    )
    indexed, _ = add_row_index(sketches.orderBy("name"), "number")
    b_sketches = indexed.toDF("b_number", "b", "b_sketch").filter(F.col("b_number") > 0)
    pairs = b_sketches.withColumn(
        "number", F.explode(F.sequence(F.lit(0), F.col("b_number") - 1))
    )
    intersection_size = F.theta_sketch_estimate(
        F.theta_intersection("a_sketch", "b_sketch")
    )
    union_size = F.theta_sketch_estimate(
        F.theta_union("a_sketch", "b_sketch", SKETCH_BITS)
    )
    return pairs.join(indexed.toDF("number", "a", "a_sketch"), "number").select(
        "a",
        "b",
        F.theta_sketch_estimate("a_sketch").alias("size_a"),
        F.theta_sketch_estimate("b_sketch").alias("size_b"),
        F.least(intersection_size / union_size, F.lit(1.0)).alias("jaccard"),
    )
