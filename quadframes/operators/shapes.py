"""Compute a structural hash of each graph, independent of node IDs, using only joins.

Colour refinement runs until the colour classes are stable. Chains are traversed by pointer
doubling, so a list or cycle takes a logarithmic number of iterations. The stable colouring fully
characterizes a connected component with at most one cycle. In other components, arcs implied by the
colouring are removed; if there are none, one node is individualized, with a copy of the component
per candidate. The reduced problem is solved recursively for all graphs and candidates in one batch
(McKay and Piperno, "Practical graph isomorphism, II", 2014).
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadframes.operators.components import connected_components
from quadframes.plans.lineage import TempTableScope
from quadframes.plans.skew import prepare_for_skew_join


class ColouredGraphs(NamedTuple):
    """A batch of disjoint graphs, with ``nodes`` as ``(graph, node, colour)`` rows.

    ``arcs`` has one ``(node, other, label)`` row in each direction for every pair of neighbours.
    """

    nodes: DataFrame
    arcs: DataFrame


def multiset_hash(*columns: Column | str) -> Column:
    """Aggregate a group's rows into an order-independent hash."""
    return F.xxhash64(F.sum(F.xxhash64(*columns).cast("decimal(38,0)")))


def derive_id(*columns: Column | str) -> Column:
    """Derive a fixed-length ID from the given columns."""
    return F.md5(F.to_json(F.struct(*columns)))


def _join_endpoints(arcs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Add the columns of each arc's source node, and those of its target as ``other_<column>``."""
    attribute_cols = nodes.drop("node").columns
    targets = nodes.select("node", *attribute_cols).toDF(
        "other", *(f"other_{name}" for name in attribute_cols)
    )
    return arcs.join(nodes, "node").join(targets, "other")


def _with_colour_class_size(nodes: DataFrame) -> DataFrame:
    """Add ``peers``: the number of nodes with this colour in the same graph."""
    class_sizes = nodes.groupBy("graph", "colour").agg(F.count("*").alias("peers"))
    return nodes.drop("peers").join(
        prepare_for_skew_join(class_sizes), ["graph", "colour"]
    )


def _refine_colours(nodes: DataFrame, messages: DataFrame) -> DataFrame:
    """Rehash each node's colour with its aggregated neighbour messages (``sees``)."""
    aggregated = nodes.join(
        messages.groupBy("node").agg(multiset_hash("sees").alias("seen")),
        "node",
        "left",
    )
    return _with_colour_class_size(
        aggregated.withColumn("colour", F.xxhash64("colour", "seen")).drop("seen")
    )


def _with_successor(arcs: DataFrame) -> DataFrame:
    """Add ``onward``: the target's unique next hop with the same label, else its only next hop."""
    outgoing = arcs.select("node", "other", "label").toDF("other", "way", "label")

    def with_unique_successor(
        df: DataFrame, keys: list[str], name: str, includes_reverse: Column
    ) -> DataFrame:
        candidates = outgoing.groupBy(*keys).agg(
            F.count("*").alias("n"),
            F.min("way").alias("low"),
            F.max("way").alias("high"),
        )
        successor = F.when(
            F.col("n") - includes_reverse.cast("int") == 1,
            F.expr("if(low = node, high, low)"),
        )
        return df.join(prepare_for_skew_join(candidates), keys, "left").select(
            *df.columns, successor.alias(name)
        )

    reverse_arcs = arcs.select("node", "other", "label").toDF("other", "node", "back")
    paired = arcs.join(reverse_arcs, ["node", "other"])
    is_symmetric = F.col("label") == F.col("back")
    paired = with_unique_successor(paired, ["other", "label"], "straight", is_symmetric)
    paired = with_unique_successor(paired, ["other"], "sole", F.lit(True))
    return paired.select(*arcs.columns, F.coalesce("straight", "sole").alias("onward"))


class ShapeHasher:
    """Computes structural graph hashes, storing intermediate results in a ``TempTableScope``.

    With ``every_choice``, hashes are equal if and only if the graphs are isomorphic. Without it,
    only one candidate is tried per tie, which avoids replication. Equal hashes then still imply
    isomorphism, but once ``guessed`` is set, unequal hashes are inconclusive.
    """

    def __init__(self, temp_tables: TempTableScope, every_choice: bool):
        self._scratch = temp_tables
        self._every_choice = every_choice
        self.guessed = False

    def hashes(self, graphs: ColouredGraphs) -> DataFrame:
        """Return the structural hash of each non-empty graph as ``(graph, shape)``."""
        arcs, arc_count = self._scratch.save_counted(graphs.arcs)
        components = graphs.nodes.select("graph", F.col("colour").alias("shape"))
        if arc_count:
            nodes = graphs.nodes.join(
                connected_components(arcs["node", "other"]), "node", "left"
            )
            nodes = self._scratch.save(
                nodes.withColumn("part", F.coalesce("component", "node"))
            )
            subgraphs = ColouredGraphs(
                nodes.select(F.col("part").alias("graph"), "node", "colour"), arcs
            )
            component_hashes = self._connected_hashes(subgraphs).withColumnRenamed(
                "graph", "part"
            )
            components = (
                nodes.select("graph", "part").distinct().join(component_hashes, "part")
            )
        return self._scratch.save(
            components.groupBy("graph").agg(multiset_hash("shape").alias("shape"))
        )

    def _connected_hashes(self, graphs: ColouredGraphs) -> DataFrame:
        nodes = self._refined(graphs)
        arcs = _join_endpoints(graphs.arcs, nodes)
        graph_stats = nodes.groupBy("graph").agg(
            F.count("*").alias("n_nodes"), multiset_hash("colour").alias("colours")
        )
        class_keys = ["graph", "colour", "other_colour", "label"]
        max_arcs = F.expr("peers * (other_peers - int(colour = other_colour))")
        arc_classes = arcs.groupBy(*class_keys).agg(
            F.count("*").alias("n_arcs"),
            (F.count("*") == F.max(max_arcs)).alias("implied"),
        )
        multicyclic_graphs, multicyclic_count = self._scratch.save_counted(
            arc_classes.groupBy("graph")
            .agg(F.sum("n_arcs").alias("n_arcs"), F.bool_or("implied").alias("shrinks"))
            .join(graph_stats, "graph")
            .filter("n_arcs > 2 * n_nodes")
            .select("graph", "shrinks")
        )
        residual_hashes = graph_stats.select("graph", F.lit(0).alias("shape")).limit(0)
        if multicyclic_count:
            residual_arcs = arcs.join(
                prepare_for_skew_join(arc_classes.filter("NOT implied")),
                class_keys,
                "semi",
            )
            residual_hashes = self._rest_hashes(
                nodes, residual_arcs, self._choices(nodes, multicyclic_graphs)
            )
        combined = graph_stats.join(residual_hashes, "graph", "left")
        return combined.select("graph", F.xxhash64("colours", "shape").alias("shape"))

    def _choices(self, nodes: DataFrame, multicyclic_graphs: DataFrame) -> DataFrame:
        """Return ``(graph, chosen)``: candidates from the smallest colour class, null if not needed."""
        irreducible_nodes = nodes.join(
            multicyclic_graphs.filter("NOT shrinks"), "graph", "semi"
        )
        smallest_classes = irreducible_nodes.groupBy("graph").agg(
            F.expr("min((peers, colour, node)) AS first")
        )
        candidates = smallest_classes.select(
            "graph", F.col("first.node").alias("chosen")
        )
        if self._every_choice:
            target_colours = prepare_for_skew_join(
                smallest_classes.select("graph", "first.colour")
            )
            class_members = irreducible_nodes.join(target_colours, ["graph", "colour"])
            candidates = class_members.select("graph", F.col("node").alias("chosen"))
        candidates = candidates.union(
            multicyclic_graphs.filter("shrinks").select("graph", F.lit(None))
        )
        candidates, chosen_count = self._scratch.save_measured(
            candidates, F.count("chosen")
        )
        self.guessed |= chosen_count > 0 and not self._every_choice
        return candidates

    def _rest_hashes(
        self, nodes: DataFrame, arcs: DataFrame, candidates: DataFrame
    ) -> DataFrame:
        """Return the minimum hash over each graph's copies, individualizing one node per copy."""
        candidates = candidates.withColumn("copy", derive_id("graph", "chosen"))

        def remap_node_id(column: str) -> Column:
            return F.md5(F.concat("copy", column)).alias(column)

        colour = F.xxhash64("colour", F.col("node") == F.col("chosen")).alias("colour")
        copy_id = F.col("copy").alias("graph")
        copies = ColouredGraphs(
            nodes.join(candidates, "graph").select(
                copy_id, remap_node_id("node"), colour
            ),
            arcs.join(candidates, "graph").select(
                remap_node_id("node"), remap_node_id("other"), "label"
            ),
        )
        copy_hashes = (
            self.hashes(copies)
            .withColumnRenamed("graph", "copy")
            .join(candidates, "copy")
        )
        return copy_hashes.groupBy("graph").agg(F.min("shape").alias("shape"))

    def _refined(self, graphs: ColouredGraphs) -> DataFrame:
        """Run colour refinement to convergence and return the recoloured nodes."""
        nodes, arcs = graphs

        def count_classes(nodes: DataFrame) -> int:
            return nodes.select("graph", "colour").distinct().count()

        message = F.xxhash64("label", "other_colour")
        while True:
            previous_count = count_classes(nodes)
            messages = _join_endpoints(arcs, nodes).withColumn("sees", message)
            nodes = self._scratch.save(_refine_colours(nodes, messages))
            if count_classes(nodes) == previous_count:
                return nodes
            ambiguous_arcs = _join_endpoints(
                arcs, nodes.filter("peers > 1")
            ).withColumn("sees", message)
            ambiguous_arcs, arc_count = self._scratch.save_counted(
                ambiguous_arcs["node", "other", "label", "sees"]
            )
            if arc_count:
                nodes = self._scratch.save(
                    _refine_colours(nodes, self._far_views(ambiguous_arcs, arc_count))
                )

    def _far_views(self, arcs: DataFrame, arc_count: int) -> DataFrame:
        """Hash the full chain starting at each arc using pointer doubling."""
        next_arc = F.when(
            F.col("onward").isNotNull(), F.array("other", "onward")
        ).alias("ahead")
        walks = _with_successor(arcs).select(
            F.array("node", "other").alias("arc"), next_arc, "sees"
        )
        walks, active_count = self._scratch.save_measured(walks, F.count("ahead"))
        for _ in range(arc_count.bit_length()):
            if not active_count:
                break
            joined = walks.join(walks.toDF("ahead", "beyond", "then"), "ahead")
            doubled = joined.select("arc", "beyond", F.xxhash64("sees", "then"))
            doubled = walks.filter("ahead IS NULL").union(doubled)
            walks, active_count = self._scratch.advance(
                walks, doubled, F.count("ahead")
            )
        return walks.select(F.col("arc")[0].alias("node"), "sees")
