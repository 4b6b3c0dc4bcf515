"""Operators for blank node structures: resource descriptions and RDF lists."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadframes.functions.terms import (
    is_blank,
    is_blank_node,
    object_columns,
    object_term,
)
from quadframes.operators.paths import build_jump_tables, reachable
from quadframes.operators.statements import TRIPLE_COLUMNS, triples
from quadframes.plans.lineage import TempTableScope, materialize
from quadframes.plans.skew import prepare_for_skew_join
from quadframes.vocabulary import RDF_FIRST, RDF_NIL, RDF_REST


def describe(quads: DataFrame, roots: DataFrame) -> DataFrame:
    """Return the triples of each ``root`` and of the blank nodes nested under it at any depth."""
    with TempTableScope() as temp_tables:
        by_edge = quads.filter(is_blank_node(object_term())).groupBy("s", "o")
        edges = temp_tables.save(
            by_edge.agg(F.bool_and(F.col("p") == RDF_FIRST).alias("to_member"))
        )
        chain_edges = edges.filter(is_blank(F.col("s")) & ~F.col("to_member")).select(
            "s", "o"
        )
        reached = reachable(roots, edges.select("s", "o"), chain_edges).toDF(
            "root", "s"
        )
    matching_quads = quads.join(
        prepare_for_skew_join(reached.select("s").distinct()), "s", "semi"
    )
    return reached.join(triples(matching_quads), "s").select("root", *TRIPLE_COLUMNS)


def _list_cells(quads: DataFrame) -> DataFrame:
    """Return the ``member``, ``fault`` and ``next`` pointer of each list node.

    ``next`` is null for malformed nodes and for the last node of a list.
    """
    first = F.when(F.col("p") == RDF_FIRST, object_term())
    rest = F.when(F.col("p") == RDF_REST, object_term())
    is_forked = (F.min(first) != F.max(first)) | (F.min(rest) != F.max(rest))
    is_truncated = (
        F.min(first).isNull() | F.min(rest).isNull() | F.min(rest)["dt"].isNotNull()
    )
    fault = F.when(is_forked, "forked").when(is_truncated, "cut")
    next_node = F.when(
        fault.isNull() & (F.min(rest)["text"] != RDF_NIL), F.min(rest)["text"]
    )
    return (
        quads.filter(F.col("p").isin(RDF_FIRST, RDF_REST) & (F.col("s") != RDF_NIL))
        .groupBy(F.col("s").alias("node"))
        .agg(
            F.min(first).alias("member"), fault.alias("fault"), next_node.alias("next")
        )
    )


def traverse_lists(quads: DataFrame, heads: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the members of well-formed lists and the ``fault`` of malformed ones, by ``head``.

    Each member has a zero-based ``position`` and a term. The fault is ``cut``, ``forked`` or
    ``looping``. Traversal uses binary lifting, so a list of a million nodes takes twenty joins and
    is never loaded into a single task.
    """
    list_heads = heads.toDF("head").filter(F.col("head") != RDF_NIL).distinct()
    walk = list_heads.select(
        "head", F.lit(0).alias("position"), F.col("head").alias("node")
    )
    with TempTableScope() as temp_tables:
        list_nodes = temp_tables.save(_list_cells(quads))
        jump_tables = build_jump_tables(
            temp_tables, list_nodes.select("node", "next").dropna()
        )
        for power, jump_table in reversed(list(enumerate(jump_tables))):
            current_and_target = F.stack(
                F.lit(2), "position", "node", F.col("position") + 2**power, "target"
            ).alias("position", "node")
            walk = (
                walk.join(jump_table, "node", "left")
                .select("head", current_and_target)
                .dropna()
            )
        visited = materialize(walk.join(list_nodes, "node", "left"))
    # Traversal stops at the tail, at a malformed or missing node, or at a valid node in a cycle.
    fault = F.coalesce(
        "fault",
        F.when(F.col("member").isNull(), "cut").when(
            F.col("next").isNotNull(), "looping"
        ),
    )
    list_faults = visited.groupBy("head").agg(
        F.max_by(fault, "position").alias("fault")
    )
    malformed = prepare_for_skew_join(list_faults.dropna())
    well_formed = prepare_for_skew_join(visited.join(malformed, "head", "anti"))
    return (
        well_formed.select("head", "position", *object_columns(F.col("member"))),
        malformed,
    )
