"""Test whether two versions of a graph are isomorphic, i.e. equal up to blank node labels.

Most graphs are resolved by comparing statement counts and ground statements (those without blank
nodes). For the rest, each version's blank nodes form a coloured graph, and the two are compared by
their ``operators.shapes`` hashes. No task ever loads an entire graph.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadframes.functions.formats import format_json
from quadframes.functions.terms import is_blank, is_blank_node, object_term
from quadframes.operators.shapes import (
    ColouredGraphs,
    ShapeHasher,
    multiset_hash,
    derive_id,
)
from quadframes.operators.statements import has_blank_node
from quadframes.operators.updates import (
    flag_table_membership,
    filter_to_matching_graphs,
)
from quadframes.plans.lineage import TempTableScope

_SIDES = ("stored", "dumped")


def _graph_version_id(side: Column) -> Column:
    return derive_id("g", side.alias("side"))


def _build_blank_node_graphs(flagged_quads: DataFrame) -> ColouredGraphs:
    """Build the coloured graph of blank nodes for each graph version.

    A statement linking two distinct blank nodes contributes to an edge label. Any other statement
    contributes only to the colour of its single blank node.
    """
    sides = F.array_compact(F.array(*(F.when(F.col(side), side) for side in _SIDES)))
    is_blank_at = {"s": is_blank(F.col("s")), "o": is_blank_node(object_term())}
    ground_terms = (F.when(~is_blank_at[pos], F.col(pos)).alias(pos) for pos in "so")
    signature = format_json(F.struct(*ground_terms, "p", "dt", "lang"))
    s, o = (F.when(is_blank_at[pos], F.md5(F.concat("graph", pos))) for pos in "so")
    out_label, in_label = (
        F.xxhash64(signature, F.lit(direction)) for direction in ("out", "in")
    )
    endpoints = F.stack(F.lit(2), s, o, out_label, o, s, in_label)
    incident_edges = (
        flagged_quads.withColumn("side", F.explode(sides))
        .withColumn("graph", _graph_version_id(F.col("side")))
        .select("graph", endpoints.alias("node", "other", "label"))
        .filter(F.col("node").isNotNull())
    )
    is_loop = F.col("node") == F.col("other")
    return ColouredGraphs(
        incident_edges.groupBy("graph", "node").agg(
            multiset_hash("label", is_loop).alias("colour")
        ),
        incident_edges.filter(~is_loop)
        .groupBy("node", "other")
        .agg(multiset_hash("label").alias("label")),
    )


def _find_hash_mismatches(
    flagged_quads: DataFrame, candidates: DataFrame, hasher: ShapeHasher
) -> DataFrame:
    """Return the candidate graphs ``g`` whose two versions have different hashes."""
    blank_quads = flagged_quads.filter(has_blank_node()).join(candidates, "g", "semi")
    versions = F.explode(
        F.array(*(_graph_version_id(F.lit(side)) for side in _SIDES))
    ).alias("graph")
    hashes = candidates.select("g", versions).join(
        hasher.hashes(_build_blank_node_graphs(blank_quads)), "graph"
    )
    per_graph = hashes.groupBy("g").agg(
        (F.min("shape") != F.max("shape")).alias("differs")
    )
    return per_graph.filter("differs")


def compare_graphs(quads: DataFrame, dumps: DataFrame) -> DataFrame:
    """Compare each dumped graph with its stored version, returning both sizes and a ``verdict``.

    The verdict is ``new``, ``identical``, ``relabelled`` or ``changed``.
    """
    is_unmatched = F.col("stored") != F.col("dumped")
    n_stored = F.count_if("stored")
    n_dumped = F.count_if("dumped")
    verdict = (
        F.when(n_stored == 0, "new")
        .when(~F.bool_or(is_unmatched), "identical")
        .when(
            (n_stored != n_dumped) | F.bool_or(is_unmatched & ~has_blank_node()),
            "changed",
        )
    )
    with TempTableScope() as temp_tables:
        flagged_quads = temp_tables.save(
            flag_table_membership(
                stored=filter_to_matching_graphs(quads, dumps), dumped=dumps
            )
        )
        graphs = temp_tables.save(
            flagged_quads.groupBy("g").agg(
                n_stored.alias("stored"),
                n_dumped.alias("dumped"),
                verdict.alias("verdict"),
            )
        )
        fast_hasher = ShapeHasher(temp_tables, every_choice=False)
        mismatches = temp_tables.save(
            _find_hash_mismatches(
                flagged_quads, graphs.filter("verdict IS NULL"), fast_hasher
            )
        )
        if fast_hasher.guessed:
            exhaustive_hasher = ShapeHasher(temp_tables, every_choice=True)
            mismatches = temp_tables.save(
                _find_hash_mismatches(flagged_quads, mismatches, exhaustive_hasher)
            )
        final_verdict = F.coalesce(
            "verdict", F.when(F.col("differs"), "changed"), F.lit("relabelled")
        )
        compared = temp_tables.keep(graphs).join(
            temp_tables.keep(mismatches), "g", "left"
        )
        return compared.select("g", "stored", "dumped", final_verdict.alias("verdict"))
