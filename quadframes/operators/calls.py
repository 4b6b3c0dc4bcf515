"""Apply a backlog of add, remove and clear calls as a single batch.

A call is ``(call_id, called_at, op, graphs)``, and its statements are rows of a second table.
Calls are atomic: one invalid statement or graph makes the whole call fail and have no effect.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadframes.functions.iris import graph_iri, is_valid_iri
from quadframes.functions.terms import is_blank
from quadframes.operators import updates
from quadframes.operators.statements import (
    STATEMENT_COLUMNS,
    has_blank_node,
    has_invalid_iri,
    has_required_terms,
)
from quadframes.plans.lineage import materialize
from quadframes.plans.skew import join_aggregate, prepare_for_skew_join

CALL_ORDER = ("called_at", "call_id")


def has_graphs() -> Column:
    """Return whether a call lists any graphs, treating a null list as empty."""
    return F.coalesce(F.array_size("graphs") > 0, F.lit(False))


def with_statements(calls: DataFrame, call_statements: DataFrame) -> DataFrame:
    """Join add and remove calls to their statements.

    Language tags are lowercased. A statement's graph is normalized to its stored IRI, or set to
    null when the call lists graphs that override it.
    """
    add_remove_calls = calls.filter(F.col("op").isin("add", "remove"))
    statement_graph = F.when(~has_graphs(), graph_iri(F.col("g")))
    return call_statements.join(
        prepare_for_skew_join(add_remove_calls), "call_id"
    ).withColumns({"lang": F.lower("lang"), "g": statement_graph})


def failed_calls(
    calls: DataFrame, call_statements: DataFrame | None = None, for_export: bool = False
) -> DataFrame:
    """Return the ``call_id`` and ``reason`` of each invalid call. Clear calls need no statements.

    ``for_export`` also rejects removals of blank nodes, which an update request cannot express.
    """
    is_clear = F.col("op") == "clear"
    graph_reason = (
        F.when(is_clear & F.exists("graphs", is_blank), "blank_graph")
        .when(
            ~is_clear & F.exists("graphs", lambda graph: graph.isNull()), "null_graph"
        )
        .when(
            F.exists("graphs", lambda graph: ~is_valid_iri(graph_iri(graph))),
            "invalid_graph",
        )
    )
    reasons = calls.select("call_id", graph_reason.alias("reason"))
    if call_statements is not None:
        reason = F.when(~has_required_terms(), "missing_term").when(
            has_invalid_iri(), "invalid_iri"
        )
        if for_export:
            reason = reason.when(
                (F.col("op") == "remove") & has_blank_node(), "removes_blank_node"
            )
        reasons = reasons.union(
            with_statements(calls, call_statements).select("call_id", reason)
        )
    return reasons.dropna().groupBy("call_id").agg(F.min("reason").alias("reason"))


def calls_to_changes(calls: DataFrame, call_statements: DataFrame) -> DataFrame:
    """Return one change per statement and listed graph, defaulting to the statement's own graph."""
    joined = with_statements(calls, call_statements)
    exploded = joined.withColumn("_listed", F.explode_outer(F.array_distinct("graphs")))
    graph = F.coalesce(graph_iri(F.col("_listed")), F.col("g"))
    return exploded.withColumn("g", graph).select(*CALL_ORDER, "op", *STATEMENT_COLUMNS)


def get_latest_clears(calls: DataFrame) -> DataFrame:
    """Return the latest clear call per graph ``g`` and the latest store-wide clear call.

    ``cleared`` holds the call's ordering key, and ``everything`` flags the store-wide clear.
    """
    clear_calls = calls.filter(F.col("op") == "clear").withColumn(
        "g", F.explode_outer("graphs")
    )
    per_graph = clear_calls.groupBy("g", (~has_graphs()).alias("everything"))
    return materialize(per_graph.agg(F.max(F.struct(*CALL_ORDER)).alias("cleared")))


def split_by_clears(
    rows: DataFrame, clears: DataFrame, since: Column | None = None
) -> tuple[DataFrame, DataFrame]:
    """Split rows into ``(cleared, retained)`` using the output of ``get_latest_clears``.

    A row is cleared if its graph was cleared after ``since``, or at any time if ``since`` is None.
    """
    per_graph = clears.filter(~F.col("everything")).select("g", "cleared")
    latest_clear = F.greatest(
        "cleared", clears.filter("everything").select("cleared").scalar()
    )
    is_retained = (
        latest_clear.isNull()
        if since is None
        else latest_clear.isNull() | (latest_clear < since)
    )
    joined = join_aggregate(rows, per_graph, ["g"], "left")
    return joined.filter(~is_retained).drop("cleared"), joined.filter(is_retained).drop(
        "cleared"
    )


def build_clear_update(calls: DataFrame) -> updates.Update:
    """Build the store update for the clear calls, all of which must be valid."""
    return updates.Update(
        split=partial(split_by_clears, clears=get_latest_clears(calls))
    )


def build_backlog_update(
    calls: DataFrame, call_statements: DataFrame
) -> updates.Update:
    """Build the store update equivalent to running already validated calls in order.

    No replay is needed: a statement's latest change determines its state, unless its graph was
    cleared afterwards. Stored statements are treated as older than every call.
    """
    clears = get_latest_clears(calls)
    changes = updates.get_latest_changes(
        calls_to_changes(calls, call_statements), CALL_ORDER
    )
    _, patch = split_by_clears(changes, clears, since=F.struct(*CALL_ORDER))
    return updates.Update(patch, partial(split_by_clears, clears=clears))


def apply_calls(
    quads: DataFrame, calls: DataFrame, call_statements: DataFrame, is_set: bool = False
) -> DataFrame:
    """Return the quads after applying the update from ``build_backlog_update``."""
    update = build_backlog_update(calls, call_statements)
    return updates.apply_update(quads, update, is_set).drop("is_new")
