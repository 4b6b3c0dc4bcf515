"""Serialize statements, calls and transactions as SPARQL Update scripts.

Scripts are returned as ``(id, part, text)`` rows. A typical script has a single part, numbered 0.
One too large for a task is split into parts, which ``plans.skew.merge_parts`` can concatenate.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadframes.functions import formats
from quadframes.functions.terms import is_blank, is_blank_node, object_term
from quadframes.operators import calls as call_operators
from quadframes.operators.components import connected_components
from quadframes.operators.statements import (
    STATEMENT_COLUMNS,
    has_blank_node,
    has_invalid_iri,
    is_valid_statement,
    skolemize_graphs,
    statements,
    serialization_error,
)
from quadframes.operators.transactions import get_committed_changes
from quadframes.operators.updates import copy_to_graphs, split_by_resource_reference
from quadframes.plans.lineage import materialize
from quadframes.plans.numbering import add_row_index, add_running_total
from quadframes.plans.pruning import split_by_keys
from quadframes.plans.skew import concat_in_parts, find_large_groups

MAX_STATEMENTS_PER_SCRIPT = 10_000

# Approximate per-statement overhead of brackets, quotes and keywords.
_MARKUP_BYTES = 64

# Sort order of the fragments within a script, and within each listed graph's block.
_OPENING, _BODY, _CLOSING = range(3)


def _raise_if_invalid(text: Column, is_valid: Column) -> Column:
    """Return ``text``, or raise an error if the statement would corrupt the output."""
    error_message = F.concat(
        F.lit("cannot export "), F.to_json(F.struct(*STATEMENT_COLUMNS))
    )
    return F.when(is_valid, text).otherwise(F.raise_error(error_message))


def _estimate_statement_bytes() -> Column:
    """Estimate a statement's serialized size in bytes without rendering it."""
    return (
        F.octet_length(F.concat_ws("", *STATEMENT_COLUMNS)).cast("bigint")
        + _MARKUP_BYTES
    )


def _header_and_footer(header: Column, footer: Column) -> Column:
    """Generate the two ``(slot, text)`` rows that enclose a body."""
    rows = F.stack(F.lit(2), F.lit(_OPENING), header, F.lit(_CLOSING), footer)
    return rows.alias("slot", "text")


def quads_to_lines(quads: DataFrame, with_graph: bool = False) -> DataFrame:
    """Add ``line``: the serialized statement or its full ``GRAPH`` block, or null if invalid."""
    text = (
        formats.format_statement_block()
        if with_graph
        else formats.format_statement_line()
    )
    return quads.withColumn("line", F.when(is_valid_statement(), text))


def calls_to_updates(calls: DataFrame, call_statements: DataFrame) -> DataFrame:
    """Render a script per add or remove call, keyed by ``call_id``. All calls must be valid."""
    command_wrappers = calls.select(
        "call_id",
        _header_and_footer(
            formats.format_command_open(F.col("op")), F.lit(formats.COMMAND_CLOSE)
        ),
    ).withColumnRenamed("slot", "section")
    call_graphs = calls.select(
        "call_id", F.posexplode("graphs").alias("graph_no", "graph")
    )
    graph_wrapper = _header_and_footer(
        formats.format_graph_open(F.col("graph")), F.lit(formats.LISTED_GRAPH_CLOSE)
    )
    lines = call_operators.with_statements(calls, call_statements.distinct()).select(
        "call_id",
        F.posexplode_outer("graphs").alias("graph_no", "graph"),
        F.lit(_BODY).alias("slot"),
        "pos",
        formats.format_statement_block().alias("text"),
    )
    body = lines.drop("graph").unionByName(
        call_graphs.select("call_id", "graph_no", graph_wrapper),
        allowMissingColumns=True,
    )
    fragments = body.withColumn("section", F.lit(_BODY)).unionByName(
        command_wrappers, allowMissingColumns=True
    )
    num_copies = F.greatest(F.array_size("graphs"), F.lit(1))
    calls_with_statements = call_operators.with_statements(calls, call_statements)
    large_groups = find_large_groups(
        calls_with_statements, ["call_id"], _estimate_statement_bytes() * num_copies
    )
    return concat_in_parts(
        fragments, ["call_id"], ["section", "graph_no", "slot", "pos"], large_groups
    )


def clears_to_updates(calls: DataFrame) -> DataFrame:
    """Render a ``script`` per clear call, keyed by ``call_id``. All calls must be valid."""

    def format_clear_command(graph: Column) -> Column:
        clear_named = F.format_string(formats.CLEAR_NAMED_GRAPH, graph)
        return F.when(graph.isNull(), formats.CLEAR_DEFAULT_GRAPH).otherwise(
            clear_named
        )

    clear_graphs = F.when(
        call_operators.has_graphs(),
        F.array_join(F.transform("graphs", format_clear_command), ""),
    )
    return calls.select(
        "call_id", clear_graphs.otherwise(formats.CLEAR_EVERYTHING).alias("script")
    )


def find_unexportable_transactions(log: DataFrame) -> DataFrame:
    """Return committed transactions that cannot be exported as updates, each with a ``reason``."""
    removes_blank_node = (F.col("op") == "remove") & has_blank_node()
    reason = F.when(has_invalid_iri(), "invalid_iri").when(
        removes_blank_node, "removes_blank_node"
    )
    validated = skolemize_graphs(get_committed_changes(log)).withColumn(
        "reason", reason
    )
    return (
        validated.dropna(subset="reason")
        .groupBy("txn", "commit_seq")
        .agg(F.min("reason").alias("reason"))
    )


def changes_to_updates(log: DataFrame, committed: DataFrame) -> DataFrame:
    """Render an update request per ``(txn, commit_seq)``, with one command per change, in order."""
    keys = ["txn", "commit_seq"]
    command = F.concat(
        formats.format_command_open(F.col("op")),
        formats.format_statement_block(),
        F.lit(formats.COMMAND_CLOSE + formats.COMMAND_SEPARATOR),
    )
    changes = get_committed_changes(
        log.select("seq", "txn", "op", *STATEMENT_COLUMNS).distinct(), committed
    )
    commands = changes.select(*keys, "seq", command.alias("text"))
    # Add an empty fragment per commit so that transactions without changes still produce a row.
    fragments = commands.union(committed.select(*keys, "commit_seq", F.lit("")))
    return concat_in_parts(
        fragments,
        keys,
        ["seq"],
        find_large_groups(log, ["txn"], _estimate_statement_bytes()),
    )


def split_for_mirror(patch: DataFrame, quads: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a patch into changes writable to a mirror of ``quads`` and rejects with a ``reason``.

    An update request can create blank nodes but cannot reference existing ones in the mirror. A
    removal whose blank nodes are all new is a no-op and is omitted from both outputs.
    """

    def extract_blank_nodes(df: DataFrame) -> DataFrame:
        endpoints = F.array("s", F.when(F.col("dt").isNull(), F.col("o")))
        return df.select(F.explode(endpoints).alias("node")).filter(
            is_blank(F.col("node"))
        )

    existing_nodes, _ = split_by_keys(
        extract_blank_nodes(quads), extract_blank_nodes(patch), ["node"]
    )
    validated = patch.withColumn("reason", serialization_error())
    matched, unmatched = split_by_resource_reference(
        validated, materialize(existing_nodes.distinct())
    )
    matched = matched.fillna("known_blank_node", ["reason"])
    has_effect = (F.col("op") == "add") | ~has_blank_node()
    writable = unmatched.filter(F.col("reason").isNull() & has_effect).drop("reason")
    return writable, matched.union(unmatched.dropna(subset="reason"))


def _with_blank_node_groups(blank_quads: DataFrame) -> DataFrame:
    """Add a ``group`` ID shared by statements that are connected through blank nodes."""
    subject_is_blank = is_blank(F.col("s"))
    edges = blank_quads.filter(subject_is_blank & is_blank_node(object_term())).select(
        "s", "o"
    )
    keyed = blank_quads.withColumn(
        "node", F.when(subject_is_blank, F.col("s")).otherwise(F.col("o"))
    )
    grouped = keyed.join(connected_components(edges), "node", "left")
    return grouped.select(
        *STATEMENT_COLUMNS, F.coalesce("component", "node").alias("group")
    )


def assign_scripts(
    quads: DataFrame, most: int = MAX_STATEMENTS_PER_SCRIPT
) -> DataFrame:
    """Assign a ``script_id`` to distinct statements so that scripts can be loaded independently.

    Blank node labels are scoped to one request, so statements connected through blank nodes must
    share a script. Groups and standalone statements get consecutive offsets and are bucketed by
    start offset, with a bucket size of ``most / 2`` statements. A group larger than a bucket gets
    its own script, and only those scripts can exceed ``most`` statements.
    """
    bucket_size = (most + 1) // 2
    standalone, standalone_count = add_row_index(
        quads.filter(~has_blank_node()), "start"
    )
    blank_quads = materialize(_with_blank_node_groups(quads.filter(has_blank_node())))
    groups, _ = add_running_total(
        blank_quads.groupBy("group").count(), "count", "start"
    )

    def compute_script_id(start: Column, size: Column) -> Column:
        return (
            2 * F.floor(start / bucket_size) + (size > bucket_size).cast("int")
        ).alias("script_id")

    scripts = groups.select(
        "group", compute_script_id(F.col("start") + standalone_count, F.col("count"))
    )
    return standalone.select(
        *STATEMENT_COLUMNS, compute_script_id(F.col("start"), F.lit(1))
    ).union(blank_quads.join(scripts, "group").select(*STATEMENT_COLUMNS, "script_id"))


def render_scripts(assigned_quads: DataFrame, op: str = "add") -> DataFrame:
    """Render a script per ``script_id`` that adds or removes each statement in its own graph."""
    is_valid = (
        is_valid_statement()
        if op == "add"
        else is_valid_statement() & ~has_blank_node()
    )
    body = assigned_quads.select(
        "script_id",
        F.lit(_BODY),
        _raise_if_invalid(formats.format_statement_block(), is_valid),
    )
    wrapper = _header_and_footer(
        F.lit(formats.COMMAND_OPEN[op]), F.lit(formats.COMMAND_CLOSE)
    )
    command_wrappers = (
        assigned_quads.select("script_id").distinct().select("script_id", wrapper)
    )
    large_groups = find_large_groups(
        assigned_quads, ["script_id"], _estimate_statement_bytes()
    )
    return concat_in_parts(
        command_wrappers.union(body), ["script_id"], ["slot"], large_groups
    )


def quads_to_updates(
    quads: DataFrame,
    op: str = "add",
    graphs: Sequence[str] = (),
    most: int = MAX_STATEMENTS_PER_SCRIPT,
) -> DataFrame:
    """Render size-limited scripts that add or remove statements in their own or the given graphs."""
    return render_scripts(
        assign_scripts(statements(copy_to_graphs(quads, graphs)), most), op
    )
