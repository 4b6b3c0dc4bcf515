"""Graph traversal over directed edge lists with two columns: source, then target."""

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadframes.functions.terms import null_text
from quadframes.plans.lineage import TempTableScope
from quadframes.plans.skew import prepare_for_skew_join

# Build shortcut edges along chains if a search has not converged after this many iterations.
PASSES_BEFORE_SHORTCUTS = 32


def transitive_closure(edges: DataFrame) -> DataFrame:
    """Return ``(source, target, hops)`` for the shortest non-empty path between each pair.

    Each iteration joins only the longest known paths to all known paths, doubling the search
    depth. The iteration count is therefore logarithmic in the graph depth, even with cycles.
    """
    direct_paths = (
        edges.toDF("source", "target").distinct().withColumn("hops", F.lit(1))
    )
    with TempTableScope() as scope:
        paths, max_hops = scope.save_measured(direct_paths, F.max("hops"))
        depth = 1
        while max_hops == depth:
            frontier = paths.filter(F.col("hops") == depth).toDF(
                "source", "middle", "head_hops"
            )
            extended = frontier.join(
                paths.toDF("middle", "target", "hops"), "middle"
            ).select("source", "target", F.col("head_hops") + F.col("hops"))
            grouped = paths.union(extended).groupBy("source", "target")
            shortest_paths = grouped.agg(F.min("hops").alias("hops"))
            paths, max_hops = scope.advance(paths, shortest_paths, F.max("hops"))
            depth *= 2
        return scope.keep(paths)


def build_jump_tables(scope: TempTableScope, successors: DataFrame) -> list[DataFrame]:
    """Build ``(node, target)`` tables for 1, 2, 4, ... hops by pointer jumping.

    Each node must have a single successor. Every jump tracks the smallest node it visits. A jump
    that would visit it twice has completed a cycle and is dropped, so cyclic input terminates too.
    """
    jumps = successors.toDF("node", "target").withColumn("least", F.col("node"))
    levels = []
    while True:
        jumps, num_jumps = scope.save_counted(jumps)
        if not num_jumps:
            return levels
        levels.append(jumps.select("node", "target"))
        doubled = jumps.toDF("node", "middle", "first").join(
            jumps.toDF("middle", "target", "second"), "middle"
        )
        jumps = doubled.filter(F.col("first") != F.col("second")).select(
            "node", "target", F.least("first", "second").alias("least")
        )


def _build_shortcuts(scope: TempTableScope, edges: DataFrame) -> list[DataFrame]:
    """Build ``(node, via, target, length)`` shortcuts of 2, 4, 8, ... hops on non-branching paths.

    On such a path each edge has one successor besides its reverse, so the edges form chains.
    """
    adjacency = (
        edges.toDF("node", "via")
        .filter("node != via")
        .groupBy("node")
        .agg(
            F.array_distinct(F.array(F.min("via"), F.max("via"))).alias("ways"),
            F.count("*").alias("n"),
        )
    )
    chain_nodes = prepare_for_skew_join(adjacency.filter("n <= 2").drop("n"))
    successors = (
        chain_nodes.selectExpr("node", "explode(ways) AS via")
        .join(chain_nodes.toDF("via", "ways"), "via")
        .withColumn("onward", F.array_remove("ways", F.col("node")))
        .filter("size(onward) = 1")
        .selectExpr("array(node, via)", "array(via, onward[0])")
    )
    exprs = "node[0] AS node", "node[1] AS via", "target[0] AS target"
    levels = enumerate(build_jump_tables(scope, successors))
    return [
        jumps.selectExpr(*exprs, f"{2**power} AS length")
        for power, jumps in levels
        if power
    ]


def distances_to(edges: DataFrame, target: str) -> DataFrame:
    """Return ``(node, hops, via)`` for the target and every node that can reach it.

    ``via`` is the smallest next hop on a shortest path. Each iteration relaxes only the incoming
    edges of nodes whose distance improved in the previous iteration.
    """
    seed = {
        "node": F.lit(target),
        "hops": F.lit(0),
        "via": null_text(),
        "fresh": F.lit(True),
    }
    visited = edges.sparkSession.range(1, numPartitions=1).withColumns(seed).drop("id")
    with TempTableScope() as scope:
        direct_edges = edges.toDF("node", "via").selectExpr(
            "*", "via AS target", "1 AS length"
        )
        graph, visited = scope.save(direct_edges), scope.save(visited)
        for iteration in count(1):
            candidates = graph.join(
                visited.filter("fresh").selectExpr("node AS target", "hops"), "target"
            )
            merged = (
                visited.selectExpr("node", "hops", "via", "false AS fresh")
                .union(candidates.selectExpr("node", "hops + length", "via", "true"))
                .groupBy("node")
                .agg(
                    F.expr("min((hops, via)) AS best"),
                    F.expr("min((hops, fresh)).fresh AS fresh"),
                )
                .select("node", "best.*", "fresh")
            )
            visited, improved = scope.advance(visited, merged, F.bool_or("fresh"))
            if not improved:
                break
            if iteration == PASSES_BEFORE_SHORTCUTS:
                shortcuts = _build_shortcuts(scope, graph.select("node", "via"))
                graph = scope.save(reduce(DataFrame.union, shortcuts, graph))
        return scope.keep(visited).drop("fresh")


def reachable(roots: DataFrame, edges: DataFrame, chains: DataFrame) -> DataFrame:
    """Return ``(root, node)`` for every node reachable from a root through zero or more edges.

    ``chains`` is the subset of edges that may form long linked lists. Shortcuts along them let the
    search traverse a list in a logarithmic number of iterations without changing the result.
    """
    seed = (
        roots.toDF("root")
        .distinct()
        .selectExpr("root", "root AS node", "true AS fresh")
    )
    with TempTableScope() as scope:
        shortcuts = [
            jumps.select("node", "target") for jumps in _build_shortcuts(scope, chains)
        ]
        graph = scope.save(
            reduce(DataFrame.union, shortcuts, edges.toDF("node", "target"))
        )
        visited, has_new_nodes = scope.save_measured(seed, F.bool_or("fresh"))
        while has_new_nodes:
            candidates = (
                visited.filter("fresh")
                .join(graph, "node")
                .selectExpr("root", "target", "true")
            )
            merged = visited.selectExpr("root", "node", "false AS fresh").union(
                candidates
            )
            next_visited = merged.groupBy("root", "node").agg(
                F.bool_and("fresh").alias("fresh")
            )
            visited, has_new_nodes = scope.advance(
                visited, next_visited, F.bool_or("fresh")
            )
        return scope.keep(visited).drop("fresh")


def find_directed_triangles(edges: DataFrame) -> DataFrame:
    """Return each cycle ``a -> b -> c -> a`` of distinct nodes once, with ``a`` the smallest.

    Each triangle is built only from its lowest-degree node, which avoids enumerating a hub's
    neighbour pairs and bounds the work at O(m^1.5) for m edges. Edges must be distinct.
    """
    edges = edges.toDF("x", "y").filter(F.col("x") != F.col("y"))
    endpoints = edges.select(F.explode(F.array("x", "y")).alias("node"))
    degrees = prepare_for_skew_join(endpoints.groupBy("node").count())
    with_degrees = edges
    for endpoint in "xy":
        with_degrees = with_degrees.join(
            degrees.toDF(endpoint, f"{endpoint}_degree"), endpoint
        )
    x_is_lower = F.expr("x_degree < y_degree OR (x_degree = y_degree AND x < y)")
    in_edges = with_degrees.filter(~x_is_lower).select(
        F.col("x").alias("y"), F.col("y").alias("lowest")
    )
    out_edges = with_degrees.filter(x_is_lower).select(
        F.col("x").alias("lowest"), F.col("y").alias("x")
    )
    triangles = in_edges.join(out_edges, "lowest").join(
        prepare_for_skew_join(edges), ["x", "y"], "semi"
    )
    canonical = F.least(
        F.array("lowest", "x", "y"),
        F.array("x", "y", "lowest"),
        F.array("y", "lowest", "x"),
    )
    return triangles.select(
        *(canonical[index].alias(name) for index, name in enumerate("abc"))
    )
