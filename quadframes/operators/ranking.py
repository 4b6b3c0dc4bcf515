"""PageRank over an edge list."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadframes.plans.lineage import TempTableScope, cached

# Salt each source's edges into buckets (lanes) of about this size to spread hubs across tasks.
EDGES_PER_LANE = 10_000


def _assign_node_ids(edges: DataFrame) -> DataFrame:
    """Return ``(node, id, degree, lanes)`` so iterations shuffle compact IDs instead of IRIs."""
    endpoints = F.stack(F.lit(2), "source", F.lit(1), "target", F.lit(0)).alias(
        "node", "outgoing"
    )
    degrees = (
        edges.select(endpoints).groupBy("node").agg(F.sum("outgoing").alias("degree"))
    )
    num_buckets = F.ceil(F.col("degree") / EDGES_PER_LANE).cast("int")
    return degrees.withColumns(
        {"id": F.monotonically_increasing_id(), "lanes": num_buckets}
    )


def _build_adjacency_lists(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return one row per source and salt bucket, with a bounded array of targets."""
    sources = nodes.withColumnRenamed("node", "source")
    targets = nodes.select(
        F.col("node").alias("target"), F.struct("id", "lanes").alias("to")
    )
    salt = F.pmod(F.hash("target"), "lanes").alias("lane")
    return (
        edges.join(sources, "source")
        .join(targets, "target")
        .groupBy("id", salt)
        .agg(F.first("degree").alias("degree"), F.collect_list("to").alias("targets"))
    )


def _propagate_rank(
    adjacency: DataFrame, inflows: DataFrame, base: float, damping: float
) -> DataFrame:
    """Split each source's rank, ``base + damping * inflow``, among its targets and sum per node."""
    salted_inflows = inflows.filter("lanes > 0").selectExpr(
        "id", "explode(sequence(0, lanes - 1)) AS lane", "inflow"
    )
    contributions = adjacency.join(salted_inflows, ["id", "lane"], "left").selectExpr(
        "inline(targets)",
        "1 / degree AS of_base",
        "nvl(inflow, 0) / degree AS of_inflow",
    )
    # Keep the base rank out of the per-edge step so iterations can reuse its generated code.
    inflow = base * F.sum("of_base") + damping * F.sum("of_inflow")
    return contributions.groupBy("id", "lanes").agg(inflow.alias("inflow"))


def page_rank(
    edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Return ``(node, rank)`` with ranks that sum to 1. Edges must be distinct.

    Each rank is a shared base plus the damped inflow from incoming edges. Only inflows are stored
    between iterations; the rank of dangling nodes is redistributed through the base.
    The adjacency lists are shuffled once and reused across iterations.
    """
    with TempTableScope() as scope:
        edges = scope.save(edges.toDF("source", "target"))
        nodes, num_nodes = scope.save_counted(_assign_node_ids(edges))
        num_nodes = max(num_nodes, 1)
        base = 1 / num_nodes
        inflows = scope.save(
            nodes.select("id", "lanes", F.lit(0.0).alias("inflow")).limit(0)
        )
        with cached(
            _build_adjacency_lists(edges, nodes).sortWithinPartitions("id", "lane")
        ) as adjacency:
            for _ in range(iterations):
                next_inflows = _propagate_rank(adjacency, inflows, base, damping)
                inflows, total_inflow = scope.advance(
                    inflows, next_inflows, F.sum("inflow")
                )
                base = (1 - damping * (total_inflow or 0.0)) / num_nodes
        ranked = scope.keep(nodes).join(scope.keep(inflows), "id", "left")
        return ranked.select(
            "node", (base + damping * F.nvl("inflow", F.lit(0.0))).alias("rank")
        )
